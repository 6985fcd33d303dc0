"""Tests for the validated load, SQL access, dashboard export and resumable rebuild."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from taktline import Plant, Workspace
from taktline.catalog import get_plans_by_name
from taktline.operators.constraints import find_row_violations
from taktline.operators.loading import ConstraintViolation
from taktline.operators.views import VIEW_NAMES
from taktline.plans import costing, dashboard, deliveries, warehouse
from taktline.settings import DEFAULTS
from taktline.sources.csv_tables import read_csv
from taktline.sources.schema import (
    ACTUAL_CYCLE_TIME,
    DEFECTS,
    DELIVERED_FILES,
    OPERATIONS,
    PARTS,
    PLANT_TABLES,
    SUPPLIERS,
    UNITS,
    USAGE,
)
from taktline.sources.tables import REJECTION_REASON
from tests.comparison import assert_results_equal, connect
from tests.factory import make_delivery, make_row, three_cars, values
from tests.stops import stopped_at


def read_csv_records(directory: Path) -> list[list[str]]:
    """Read all records of a CSV dataset, including headers, as a non-Spark consumer would."""
    records = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            records += csv.reader(file)
    return records


@pytest.fixture(scope="module")
def rebuilt(spark, small_source, tmp_path_factory):
    """Return the output directory and result of an uninterrupted rebuild."""
    output = str(tmp_path_factory.mktemp("rebuilt"))
    return output, dashboard.full_rebuild(spark, small_source, output).toArrow()


def test_rejections_cascade_to_child_tables_with_reasons(spark, source_of, output):
    tables = three_cars()
    tables[SUPPLIERS] = [
        make_row(SUPPLIERS, 0, reliability_score=101),
        make_row(SUPPLIERS),
        make_row(SUPPLIERS, 2),
    ]
    tables[PARTS] += [make_row(PARTS, 3, primary_supplier_id=2)]
    tables[USAGE] += [make_row(USAGE, 9, part_id=3)] * 2
    tables[UNITS] += [
        make_row(UNITS, "car-9", production_start_date_id=20250231, shift_name="night")
    ]
    tables[OPERATIONS] += [
        make_row(OPERATIONS, 9, unit_id="car-9"),
        make_row(OPERATIONS, 1, actual=23),
    ]
    tables[DEFECTS] += [make_row(DEFECTS, 9, operation_id=9)]
    summary = warehouse.warehouse_load(spark, source_of(tables), output)

    def get_rejections(spec):
        return values(
            Workspace(spark, output).plant_table(spec).quarantine(),
            spec.key,
            REJECTION_REASON,
        )

    assert get_rejections(SUPPLIERS) == [
        (0, "reliability_score: range"),
        (2, "supplier_name: unique"),
    ]
    assert get_rejections(PARTS) == [(3, "primary_supplier_id: foreign_key")]
    assert get_rejections(USAGE) == [(9, "part_id: foreign_key")]
    assert get_rejections(UNITS) == [
        ("car-9", "shift_name: allowed; production_start_date_id: foreign_key")
    ]
    assert get_rejections(OPERATIONS) == [
        (1, "operation_id: unique"),
        (9, "unit_id: foreign_key"),
    ]
    assert get_rejections(DEFECTS) == [(9, "operation_id: foreign_key")]
    assert (USAGE.name, 8, 1, 1, 6) in summary.collect()


def test_failed_strict_load_publishes_nothing_and_reload_overwrites(
    spark, three_car_source, messy_source, output
):
    initial_summary = warehouse.warehouse_load(
        spark, three_car_source, output, strict=True
    )
    with pytest.raises(ConstraintViolation, match=OPERATIONS.name):
        warehouse.warehouse_load(spark, messy_source, output, strict=True)
    for reload in (False, True):
        if reload:
            assert_results_equal(
                warehouse.warehouse_load(spark, three_car_source, output),
                initial_summary,
            )
        row_counts = warehouse.table_row_counts(spark, f"{output}/warehouse")
        assert_results_equal(row_counts, initial_summary.select("table_name", "n_rows"))
    expected_names = sorted([*(table.name for table in PLANT_TABLES), "dim_date"])
    assert Workspace(spark, output).table_names() == expected_names


def test_reset_is_atomic_and_drops_derived_tables(spark, source_of, output):
    files = [make_delivery(1, OPERATIONS, [make_row(OPERATIONS, 7, unit_id="car-3")])]
    old_source = source_of(three_cars() | {DELIVERED_FILES: files})
    new_source = source_of({})
    warehouse_path = f"{output}/warehouse"
    workspace = Workspace(spark, output)
    warehouse.warehouse_load(spark, old_source, output)
    deliveries.warehouse_append(spark, old_source, output)
    costing.unit_finalize(spark, warehouse_path, output)
    snapshot = (
        warehouse.table_row_counts(spark, warehouse_path).toArrow(),
        workspace.table_names(),
    )

    with stopped_at("/_resets/", "_PUBLISHED"):
        warehouse.warehouse_load(spark, new_source, output)
    assert_results_equal(warehouse.table_row_counts(spark, warehouse_path), snapshot[0])
    assert workspace.table_names() == snapshot[1]
    with stopped_at("/_resets/", "_PUBLISHED", after_writing=True):
        warehouse.warehouse_load(spark, new_source, output)
    assert len(workspace.table_names()) == 12
    assert deliveries.warehouse_append(spark, new_source, output).isEmpty()
    assert Plant(spark, warehouse_path).operations.isEmpty()
    assert set(
        values(warehouse.check_foreign_keys(spark, warehouse_path), "n_orphan_rows")
    ) == {0}


def test_loaded_warehouse_passes_all_checks(spark, rebuilt):
    warehouse_path = f"{rebuilt[0]}/warehouse"
    assert set(
        values(warehouse.check_row_constraints(spark, warehouse_path), "n_violations")
    ) == {0}
    assert warehouse.check_unique_keys(spark, warehouse_path).isEmpty()
    assert (
        values(warehouse.check_foreign_keys(spark, warehouse_path), "n_orphan_rows")
        == [0] * 24
    )


def test_checks_list_all_constraints_and_foreign_keys_for_empty_tables(
    spark, source_of, three_car_source
):
    empty_source = source_of({})
    assert_results_equal(
        *(
            warehouse.check_row_constraints(spark, s)
            for s in (empty_source, three_car_source)
        )
    )
    assert (
        values(warehouse.check_foreign_keys(spark, empty_source), "n_orphan_rows")
        == [0] * 24
    )


def test_invalid_rows_are_reported_once_per_violated_constraint(spark, source_of):
    operations = [
        make_row(OPERATIONS),
        make_row(OPERATIONS, 2, actual=-1, shift_name=None),
    ]
    source = source_of({OPERATIONS: operations})
    violations = find_row_violations(Plant(spark, source).raw(OPERATIONS), OPERATIONS)
    assert values(violations, "operation_id", "column_name", "rule_name") == [
        (2, ACTUAL_CYCLE_TIME, "non_negative"),
        (2, "shift_name", "not_null"),
    ]


def test_sql_reads_tables_and_views_by_name(spark, three_car_source):
    views = warehouse.warehouse_sql_query(spark, three_car_source, sql="SHOW VIEWS")
    table_names = {table.name for table in PLANT_TABLES}
    assert set(values(views, "viewName")) == {*table_names, "dim_date", *VIEW_NAMES}
    assert (
        spark.sql("SELECT max(total_cost) FROM fact_production_unit").first()[0]
        == 957.5
    )
    for name in VIEW_NAMES:
        assert_results_equal(
            spark.table(name), get_plans_by_name()[name](spark, three_car_source)
        )


def test_exports_preserve_query_values_and_order(
    spark, three_car_source, messy_source, output
):
    dashboard.bi_export(spark, three_car_source, output)
    dashboard.bi_export(spark, messy_source, output)
    for name in (
        *VIEW_NAMES,
        "cost_monthly_trend",
        "defect_trend_monthly",
        "oee_line_monthly",
    ):
        expected_df = get_plans_by_name()[name](spark, messy_source)
        assert read_csv_records(Path(output, "export", name))[0] == expected_df.columns
        assert_results_equal(
            read_csv(spark, f"{output}/export/{name}", expected_df.schema), expected_df
        )
    for name in dashboard.DASHBOARD_REPORTS[:6]:
        report_records = read_csv_records(Path(output, "reports", name))
        assert read_csv_records(Path(output, "export", name)) == report_records
    header, *records = read_csv_records(Path(output, "export", "defect_pareto_by_part"))
    cumulative_defects = [
        int(record[header.index("cum_defects")]) for record in records
    ]
    assert len(cumulative_defects) > 2 and cumulative_defects == sorted(
        cumulative_defects
    )


def test_rebuild_resumes_after_interruption(spark, small_source, rebuilt, output):
    failure_points = [
        ("/finalized_unit/",),
        ("/vw_oee_daily/",),
        ("/rebuild/", "/reports"),
        ("/export",),
    ]
    for path_fragments in failure_points:
        with stopped_at(*path_fragments):
            dashboard.full_rebuild(spark, small_source, output)
    assert_results_equal(
        dashboard.full_rebuild(spark, small_source, output), rebuilt[1]
    )
    for dataset in Path(rebuilt[0], "export").iterdir():
        resumed_records = read_csv_records(Path(output, "export", dataset.name))
        assert sorted(resumed_records) == sorted(read_csv_records(dataset))
    write_counts = Counter(
        version.parent.name for version in Path(output, "warehouse").glob("*/*")
    )
    assert (
        write_counts[OPERATIONS.name],
        write_counts["finalized_unit"],
        write_counts["vw_oee_daily"],
    ) == (1, 2, 2)


def test_rebuild_restarts_after_settings_change_or_completion(
    spark, three_car_source, output
):
    with stopped_at("/rebuild/", "/views"):
        dashboard.full_rebuild(spark, three_car_source, output)
    zero_burden_settings = DEFAULTS.override(
        costing={"labor_burden": 0}, training={"n_trees": 5}
    )
    for train_models in (False, True):
        overview = dashboard.full_rebuild(
            spark,
            three_car_source,
            output,
            zero_burden_settings,
            train_models=train_models,
        )
        assert values(overview, "total_spend") == [2040.0]
        assert (
            Path(output, "export", "defect_feature_importance").exists() == train_models
        )
    assert len(list(Path(output, "warehouse", OPERATIONS.name).iterdir())) == 3
