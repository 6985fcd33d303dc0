"""Test the scans and shuffles in physical query plans."""

from __future__ import annotations

import re

import pytest

from taktline import Plant, Workspace
from taktline.operators import downtime, screening, units
from taktline.plans import costing, deliveries, line, quality, warehouse
from taktline.settings import DEFAULTS
from taktline.sources.schema import DELIVERED_FILES, OPERATIONS, USAGE
from tests.factory import make_delivery, make_row, three_cars


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def get_shuffle_keys(plan: str) -> list[list[str]]:
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    return sorted(re.findall(r"(\w+)#", keys) for keys in shuffles)


def test_deduplication_scans_only_required_columns(spark, small_source, explain):
    plan = explain(costing.unit_material_rollup(spark, small_source))
    assert get_scanned_columns(plan) == {"usage_id", "unit_id", "total_cost"}


def test_quality_status_does_not_scan_operations_or_usage(spark, small_source, explain):
    plan = explain(costing.qc_status_distribution(spark, small_source))
    assert get_scanned_columns(plan) == {"unit_id", "resolution"}


def test_defect_join_does_not_reshuffle_operations(
    spark, small_source, no_broadcast, explain
):
    keys = get_shuffle_keys(
        explain(quality.rolled_throughput_yield(spark, small_source))
    )
    assert keys.count(["operation_id"]) == 2


def test_warehouse_oee_query_shuffles_only_aggregates(
    spark, three_car_source, output, explain
):
    warehouse.warehouse_load(spark, three_car_source, output)
    plan = explain(line.vw_oee_daily(spark, f"{output}/warehouse"))
    assert get_shuffle_keys(plan) == [["station_id", "date_id"]]


def test_containment_pushes_down_severity_filter(spark, small_source, explain):
    plan = explain(quality.defect_containment(spark, small_source))
    assert "EqualTo(severity,critical)" in plan


def test_color_sequence_is_not_partitioned_by_station(spark, small_source, explain):
    keys = get_shuffle_keys(
        explain(downtime.color_sequence(Plant(spark, small_source)))
    )
    assert ["_range"] in keys and ["station_id"] not in keys


def test_validation_shuffles_fact_table_once(spark, small_source, explain):
    raw_df = Plant(spark, small_source).raw(OPERATIONS)
    assert (
        len(
            get_shuffle_keys(
                explain(screening.validate_rows(raw_df, OPERATIONS, {}, None))
            )
        )
        == 1
    )


def test_rollups_do_not_sort_fact_tables(spark, small_source, explain):
    for rollup in (units.labor_rollup, units.material_rollup, units.quality_rollup):
        assert "Sort" not in explain(rollup(Plant(spark, small_source)))


def test_month_filter_prunes_warehouse_partitions(
    spark, three_car_source, output, explain
):
    warehouse.warehouse_load(spark, three_car_source, output)
    query = f"SELECT operation_id FROM {OPERATIONS.name} WHERE month_id = 202412"
    df = warehouse.warehouse_sql_query(spark, f"{output}/warehouse", sql=query)
    assert re.search(r"PartitionFilters: .*= 202412", explain(df)) and df.count() == 6


def test_materialized_units_are_reused_unless_stale(spark, source_of, output):
    files = [
        make_delivery(
            1, OPERATIONS, [make_row(OPERATIONS, 7, unit_id="car-3", actual=60)]
        )
    ]
    source = source_of(three_cars() | {DELIVERED_FILES: files})
    warehouse_dir = f"{output}/warehouse"

    def query_max_cost(settings=DEFAULTS) -> tuple[float, bool]:
        query = "SELECT max(total_cost) FROM vw_unit_summary"
        df = warehouse.warehouse_sql_query(spark, warehouse_dir, settings, sql=query)
        return df.first()[0], any("/fact_" in path for path in df.inputFiles())

    warehouse.warehouse_load(spark, source, output)
    costing.unit_finalize(spark, warehouse_dir, output)
    assert query_max_cost() == (957.5, False)
    assert query_max_cost(DEFAULTS.override(costing={"labor_burden": 0})) == (
        925.0,
        True,
    )
    deliveries.operation_corrections_merge(spark, source, output)
    assert query_max_cost() == (1007.5, True)
    deliveries.unit_refinalize(spark, source, output)
    assert query_max_cost() == (1007.5, False)

    new_usage_df = Plant(
        spark, source_of({USAGE: [make_row(USAGE, 99, unit_id="car-3")]})
    ).usage
    Workspace(spark, output).plant_table(USAGE).append(new_usage_df)
    assert query_max_cost() == (1407.5, True)
    deliveries.unit_refinalize(spark, source, output)
    assert query_max_cost() == (1407.5, False)
