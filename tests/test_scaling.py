"""Test large-table execution plans on small synthetic datasets."""

from __future__ import annotations

import re

import pytest

from taktline import Plant, Workspace
from taktline.functions import joins, layout
from taktline.functions.frames import create_local_dataframe
from taktline.operators.context import label_operations
from taktline.operators.loading import StagedLoad
from taktline.operators.screening import validate_rows
from taktline.operators.units import finalize, material_rollup, filter_to_serials
from taktline.plans import dashboard, deliveries, warehouse
from taktline.plans.line import color_changeover
from taktline.plans.planning import material_reconciliation
from taktline.plans.quality import rolled_throughput_yield
from taktline.plans.risk import risk_stratified_split
from taktline.sources import csv_tables, schema
from taktline.sources.tables import N_COPIES, REJECTION_REASON, Table
from taktline.sources.workspace import Report
from taktline.streaming.backfill import live_operation_merge
from tests.comparison import assert_results_equal
from tests.factory import make_delivery, make_row, values, write_plant

N_ROWS, ROWS_PER_TASK = 3000, 200


@pytest.fixture(autouse=True)
def large(monkeypatch):
    """Treat every table as large and lower the target task size to a few hundred rows."""
    monkeypatch.setattr(joins, "_SMALL_BYTES", 0)
    monkeypatch.setattr(layout, "_ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def tables() -> dict:
    """Build per-unit operation and usage rows, with duplicates, a hot key and an orphan row."""
    serials = {n: f"car-{n:04d}" for n in range(N_ROWS)}
    operations = [
        make_row(schema.OPERATIONS, n, unit_id=serial) for n, serial in serials.items()
    ]
    usage = [make_row(schema.USAGE, n, unit_id=serial) for n, serial in serials.items()]
    orphan = make_row(schema.OPERATIONS, N_ROWS, unit_id="stranger")
    colors = ("Red", "Red", "Blue")
    return {
        schema.ORDERS: [make_row(schema.ORDERS)],
        schema.UNITS: [
            make_row(schema.UNITS, serials[n], color_name=colors[n % 3])
            for n in serials
        ],
        schema.OPERATIONS: [*operations, orphan, operations[1], *[operations[2]] * 500],
        schema.DEFECTS: [
            make_row(schema.DEFECTS, n, unit_id=serials[1]) for n in (1, 2)
        ],
        schema.USAGE: [
            *usage[1:],
            usage[1],
            *[usage[2] | {"usage_id": -n} for n in range(150)],
        ],
    }


@pytest.fixture(scope="module")
def source(tables, tmp_path_factory) -> str:
    return write_plant(tmp_path_factory.mktemp("large"), tables)


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def get_sized_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the keys of shuffles with a fixed partition count large enough for N_ROWS."""
    matches = re.findall(r"hashpartitioning\((.*?), (\d+)\), REPARTITION_BY_NUM", plan)
    return [
        re.findall(r"(\w+)#", keys)
        for keys, n in matches
        if int(n) * ROWS_PER_TASK >= N_ROWS
    ]


def test_yield_deduplicates_in_bounded_partitions(spark, source, explain):
    yields_df = rolled_throughput_yield(spark, source)
    assert ["operation_id"] in get_sized_shuffle_keys(explain(yields_df))
    assert values(yields_df, "n_operations", "n_defective") == [(N_ROWS + 1, 1)]


@pytest.mark.parametrize("size", [N_ROWS, 4 * N_ROWS])
def test_partition_size_is_bounded_regardless_of_row_count_and_skew(spark, size):
    df = spark.range(size).selectExpr("if(id % 3 = 0, null, id) AS key")
    partition_layout = layout.PartitionLayout.of(df, "key")
    counts_df = partition_layout.aggregate(
        df, lambda subset_df: subset_df.groupBy("key").count()
    )
    sizes_df = (
        counts_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        len(partition_layout.hot_values) == 1
        and max(values(sizes_df, "count")) <= ROWS_PER_TASK
    )
    assert values(counts_df, "key", "count") == values(
        df.groupBy("key").count(), "key", "count"
    )


def test_split_labels_operations_in_bounded_partitions(
    spark, source, no_broadcast, explain
):
    plan = explain(label_operations(Plant(spark, source)))
    assert get_sized_shuffle_keys(plan) == [["operation_id"]] * 2
    sizes_df = (
        risk_stratified_split(spark, source)
        .groupBy("defect_occurred", "is_test")
        .count()
    )
    assert values(sizes_df, *sizes_df.columns) == [
        (0, False, 2400),
        (0, True, 600),
        (1, False, 1),
    ]


@pytest.fixture
def staged(monkeypatch, explain):
    """Return a function that gets the plan of the last DataFrame staged for a given table."""
    staged_dfs, original_stage = {}, Table.stage

    def spy_stage(table, df, *options):
        staged_dfs[table.folder.name] = df
        return original_stage(table, df, *options)

    monkeypatch.setattr(Table, "stage", spy_stage)
    return lambda name: explain(staged_dfs[name], "formatted")


@pytest.fixture
def corrected_source(tables, source_of) -> str:
    changes = [
        make_row(schema.OPERATIONS, 7, unit_id="car-0008"),
        make_row(schema.OPERATIONS, N_ROWS + 1),
    ]
    return source_of(
        tables
        | {schema.DELIVERED_FILES: [make_delivery(1, schema.OPERATIONS, changes)]}
    )


def test_candidate_split_finds_all_matches_and_preserves_rows(spark, no_broadcast):
    df = spark.range(N_ROWS).selectExpr("nullif(id, 5) AS id")
    expected_ids = list(range(0, N_ROWS, 10))
    candidates_df, unmatched_df = joins.split_by_candidate_keys(
        df, spark.range(0, N_ROWS, 10)
    )
    assert values(candidates_df, "id") == expected_ids
    assert values(candidates_df.union(unmatched_df), "id") == values(df, "id")
    int_keys_df = spark.range(0, N_ROWS, 10).selectExpr("int(id) AS id")
    assert set(expected_ids) <= set(
        values(joins.split_by_candidate_keys(df, int_keys_df)[0], "id")
    )


def test_refinalize_prefilters_facts_with_bloom_filter(
    spark, corrected_source, output, no_broadcast, staged
):
    changes_df = deliveries.unit_refinalize(spark, corrected_source, output)
    assert values(changes_df, "unit_id") == ["car-0007", "car-0008"]
    assert "bit_or" in staged(schema.OPERATIONS.name)


def test_serial_filter_uses_shuffle_join_only_for_units(
    spark, source, no_broadcast, explain
):
    serials_df = create_local_dataframe(
        spark, [("car-0001",), ("car-0002",)], "unit_id string"
    )
    units_df = finalize(filter_to_serials(Plant(spark, source), serials_df))
    assert len(re.findall(r"SortMergeJoin .*LeftSemi", explain(units_df))) == 1
    assert values(
        units_df, "unit_id", "total_actual_cycle_time_minutes", "total_material_cost"
    ) == [
        ("car-0001", 20.0, 400.0),
        ("car-0002", 20.0, 151 * 400.0),
    ]


@pytest.mark.parametrize(
    "share", [slice(0), slice(None, None, 2)], ids=["none", "half"]
)
def test_bloom_filter_false_positives_do_not_affect_finalized_units(
    spark, messy_source, no_broadcast, monkeypatch, share
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    plant = Plant(spark, messy_source)
    affected_ids = values(plant.units, "unit_id")[share]
    unknown_ids = [None, *(f"stranger-{n}" for n in range(200))][share]
    serials_df = create_local_dataframe(
        spark, zip([*affected_ids, *unknown_ids]), "unit_id string"
    )
    df = finalize(plant)
    assert_results_equal(
        finalize(filter_to_serials(plant, serials_df)),
        df.filter(df.unit_id.isin(affected_ids)),
    )


def test_rollups_deduplicate_per_unit(spark, source, explain):
    costs_df = material_rollup(Plant(spark, source))
    assert get_sized_shuffle_keys(explain(costs_df)) == [["unit_id"]]
    assert values(costs_df, "total_material_cost") == [400.0] * (N_ROWS - 2) + [
        151 * 400.0
    ]


def test_duplicate_keys_are_counted_in_bounded_partitions(spark, source, explain):
    duplicates_df = warehouse.check_unique_keys(spark, source)
    shuffle_keys = get_sized_shuffle_keys(explain(duplicates_df))
    assert ["operation_id"] in shuffle_keys and ["usage_id"] in shuffle_keys
    assert values(duplicates_df, *duplicates_df.columns[1:]) == [
        ("operation_id", "1", 2, 1),
        ("operation_id", "2", 501, 1),
        ("usage_id", "1", 2, 1),
    ]


def get_full_row_shuffle_keys(plan: str) -> set[str]:
    """Return the first key of each shuffle of full operation rows in a formatted plan."""
    matches = re.findall(
        r"\) Exchange\nInput .*?: (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    return {key for columns, key in matches if "received_at" in columns}


@pytest.fixture
def many_cars(configure):
    """Set the broadcast threshold so a short list of serials fits but the units table does not."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})


def test_rebuild_does_not_shuffle_full_operation_rows_by_unit(
    spark, source, output, many_cars, staged
):
    overview_df = dashboard.full_rebuild(spark, source, output)
    assert values(overview_df, "n_units", "n_defects") == [(N_ROWS - 1, 2)]
    plan = staged(schema.OPERATIONS.name)
    assert get_full_row_shuffle_keys(plan) == {"operation_id"} and [
        "operation_id"
    ] in get_sized_shuffle_keys(plan)
    rejected_df = Workspace(spark, output).plant_table(schema.OPERATIONS).quarantine()
    assert values(rejected_df, "unit_id", REJECTION_REASON) == [
        ("stranger", "unit_id: foreign_key")
    ]


@pytest.mark.parametrize("limit", ["2k", "-1"], ids=["few_missing", "many_missing"])
def test_foreign_key_check_does_not_shuffle_valid_rows(
    spark, source_of, configure, explain, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    spec = schema.OPERATIONS
    serials = ["car-1", "stranger", None, ""] * 150
    operations = [make_row(spec, n, unit_id=serial) for n, serial in enumerate(serials)]
    plant = Plant(
        spark, source_of({schema.UNITS: [make_row(schema.UNITS)], spec: operations * 2})
    )
    parents = {schema.get_foreign_keys(spec)[0]: plant.raw(schema.UNITS)}
    validated_df = validate_rows(plant.raw(spec), spec, parents, None)
    if limit == "-1":
        assert re.search(r"BroadcastHashJoin .*_word.* LeftAnti", explain(validated_df))
    else:
        assert get_full_row_shuffle_keys(explain(validated_df, "formatted")) == {
            "operation_id"
        }
    reasons = {"car-1": None, None: "unit_id: not_null"}
    assert values(validated_df, spec.key, N_COPIES, REJECTION_REASON) == [
        (n, 2, reasons.get(serial, "unit_id: foreign_key"))
        for n, serial in enumerate(serials)
    ]


def test_rebuild_samples_tables_and_counts_parts_once(
    spark, three_car_source, output, monkeypatch
):
    sampled_keys = []
    input_paths = []
    original_of = layout.PartitionLayout.of
    original_save = Workspace.save_reports

    def spy_layout_of(df, *columns):
        sampled_keys.extend(columns)
        return original_of(df, *columns)

    def spy_save_reports(workspace, *reports):
        input_paths.extend(
            path for report in reports for path in report.rows.inputFiles()
        )
        return original_save(workspace, *reports)

    monkeypatch.setattr(layout.PartitionLayout, "of", spy_layout_of)
    monkeypatch.setattr(Workspace, "save_reports", spy_save_reports)
    assert values(
        dashboard.full_rebuild(spark, three_car_source, output), "n_units"
    ) == [3]
    assert sorted(sampled_keys) == sorted(spec.key for spec in schema.PLANT_TABLES)
    assert not [
        path
        for path in input_paths
        if schema.USAGE.name in path or "vw_defect_pareto" in path
    ]


def test_table_export_limits_rows_per_file(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_tables, "_ROWS_PER_FILE", 1000)
    summary_df = warehouse.csv_table_export(spark, source, str(tmp_path))
    assert (schema.OPERATIONS.name, N_ROWS + 502, True) in summary_df.collect()
    files = (tmp_path / "tables" / f"{schema.OPERATIONS.name}.csv").glob("*.csv")
    assert sorted(file.read_text().count("\n") - 1 for file in files) == [
        502,
        1000,
        1000,
        1000,
    ]
    Workspace(spark, str(tmp_path)).save_reports(
        Report("long", spark.range(N_ROWS), ["id"])
    )
    assert len(list((tmp_path / "reports" / "long").glob("*.csv"))) == 1


def test_load_detects_conflicts_in_bounded_partitions(
    spark, tables, source_of, output, monkeypatch
):
    repartitioned_columns = []
    original_deal = layout.PartitionLayout.deal

    def spy_deal(self, df):
        repartitioned_columns.append(df.columns)
        return original_deal(self, df)

    monkeypatch.setattr(layout.PartitionLayout, "deal", spy_deal)
    spec = schema.OPERATIONS
    raw_df = Plant(
        spark, source_of({spec: [*tables[spec], make_row(spec, 9, actual=99)]})
    ).raw(spec)
    load = StagedLoad.write(Workspace(spark, output), {spec: []}, {spec: raw_df})
    assert load.summary(strict=False).collect() == [(spec.name, 3503, 0, 501, 1, 3001)]
    assert [spec.key] in repartitioned_columns


def test_streaming_merge_shuffles_full_rows_only_by_operation_id(
    spark, source, output, many_cars, staged
):
    outcomes_df = live_operation_merge(spark, source, output)
    assert values(outcomes_df, *outcomes_df.columns) == [
        ("merged", N_ROWS),
        ("unit_id: foreign_key", 1),
    ]
    plan = staged(schema.OPERATIONS.name)
    assert get_full_row_shuffle_keys(plan) == {
        "operation_id"
    } and get_sized_shuffle_keys(plan) == [["operation_id"]]


def test_colors_are_joined_and_sorted_in_bounded_partitions(
    spark, source, no_broadcast, explain
):
    sequence_df = color_changeover(spark, source)
    shuffle_keys = get_sized_shuffle_keys(explain(sequence_df))
    assert ["unit_id", "_slice"] in shuffle_keys and ["_range"] in shuffle_keys
    expected = [(n, n > 0 and n % 3 != 1) for n in range(N_ROWS)]
    assert values(sequence_df, "operation_id", "color_changed") == expected


def test_material_is_reconciled_in_bounded_partitions(spark, source, explain):
    differences_df = material_reconciliation(spark, source)
    n_input_rows = N_ROWS + Plant(spark, source).raw(schema.USAGE).count()
    partition_counts = re.findall(
        r"\(unit_id#\d+, (\d+)\), REPARTITION_BY_NUM", explain(differences_df)
    )
    assert max(map(int, partition_counts)) * ROWS_PER_TASK >= n_input_rows
    assert values(differences_df, *differences_df.columns) == [
        ("car-0000", 1, 1, 0, 0.0, "missing"),
        ("car-0002", 1, 1, 151, 151 * 400.0, "excess"),
    ]


def test_parent_keys_are_aggregated_in_bounded_partitions(spark, source, explain):
    counts_df = warehouse.check_foreign_keys(spark, source)
    assert ["target", "id", "serial"] in get_sized_shuffle_keys(explain(counts_df))
    orphans = [row for row in counts_df.collect() if row.n_orphan_rows]
    assert orphans == [(schema.OPERATIONS.name, "unit_id", N_ROWS + 502, 1, 1)]


def test_unaffected_rows_bypass_upsert_join(
    spark, corrected_source, output, no_broadcast, explain
):
    merged_df = deliveries.operation_corrections_merge(spark, corrected_source, output)
    assert re.search(r"BroadcastHashJoin .*_word.* LeftAnti", explain(merged_df))
    actions = values(merged_df.groupBy("merge_action").count(), "merge_action", "count")
    assert actions == [("inserted", 1), ("unchanged", N_ROWS), ("updated", 1)]
