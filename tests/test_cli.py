"""Tests for the CLI and the settings file."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from taktline.catalog import get_plans_by_name
from taktline.cli import main
from taktline.settings import DEFAULTS
from taktline.sources.csv_tables import read_csv
from tests.factory import values


def test_help_lists_every_query_and_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*get_plans_by_name(), "watch"} <= set(capsys.readouterr().out.split())


def test_sql_runs_on_loaded_warehouse(spark, three_car_source, output, capsys):
    main(
        ["warehouse_load", "--source", three_car_source, "--output", output, "--strict"]
    )
    statement = "SELECT sum(total_cost) FROM vw_unit_summary"
    main(["warehouse_sql_query", "--source", f"{output}/warehouse", "--sql", statement])
    assert "2135.83" in capsys.readouterr().out


def test_settings_overrides_apply_to_saved_result(
    spark, three_car_source, tmp_path, output
):
    settings_path = tmp_path / "plant.toml"
    settings_path.write_text(
        "[costing]\nlabor_burden = 1.2\n[calendar]\nlast_day = 2024-12-30\n"
    )
    command = [
        "vw_unit_summary",
        "--source",
        three_car_source,
        "--settings",
        str(settings_path),
    ]
    main([*command, "--save", output])
    with pytest.raises(AnalysisException, match="already exists"):
        main([*command, "--save", output])
    assert values(read_csv(spark, output), "total_cost") == ["514.8", "630.6"]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="costs"):
        DEFAULTS.override(costs={})
    with pytest.raises(TypeError, match="burden"):
        DEFAULTS.override(costing={"burden": 2})
    with pytest.raises(ValueError, match="calendar ends"):
        DEFAULTS.override(calendar={"last_day": date(2020, 1, 1)})
