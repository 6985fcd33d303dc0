"""Tests for ingesting, appending and merging delivered files. All malformed lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from taktline import Plant, Workspace
from taktline.operators import units
from taktline.plans import deliveries
from taktline.plans.costing import unit_finalize
from taktline.plans.warehouse import warehouse_load
from taktline.sources.schema import (
    ACTUAL_CYCLE_TIME,
    DEFECTS,
    DELIVERED_FILES,
    DOWNTIME,
    OPERATIONS,
    UNITS,
)
from taktline.sources.tables import REJECTION_REASON
from tests.comparison import assert_results_equal, connect, run_named_query
from tests.factory import (
    csv_text,
    make_delivery,
    make_messy_plant,
    make_row,
    three_cars,
    values,
)
from tests.stops import stopped_at

HEADER = f"unit_id,terminal,operation_id,{ACTUAL_CYCLE_TIME},date_id"
MALFORMED_ROW = (None, None, None, None, True)
EXPECTED_ROWS_BY_LINE = {
    "a,t,1,2.5,3": ("a", 1, 2.5, 3, False),
    '"a,""b""","","12.0","-7",': ('a,"b"', 12, -7.0, None, False),
    '"",,,,': (None, None, None, None, False),
    '"""",,-007,0.10,-0': ('"', -7, 0.1, 0, False),
    " a ,,9223372036854775807,1,2147483647": (" a ", 2**63 - 1, 1.0, 2**31 - 1, False),
    '"' + 'x,""' * 20_000 + '",,1,1,1': ('x,"' * 20_000, 1, 1.0, 1, False),
    "a,t,9223372036854775808,1,1": MALFORMED_ROW,
    "a,t,1,1,2147483648": MALFORMED_ROW,
    f"a,t,1,{'9' * 400},1": MALFORMED_ROW,
    "a,t, 1,1,1": MALFORMED_ROW,
    "a,t,+1,1,1": MALFORMED_ROW,
    "a,t,1.00,1,1": MALFORMED_ROW,
    "a,t,1,1e3,1": MALFORMED_ROW,
    "a,t,1,.5,1": MALFORMED_ROW,
    "a,t,1,5.,1": MALFORMED_ROW,
    "a,t,1,NaN,1": MALFORMED_ROW,
    "a,t,1\r,1,1": MALFORMED_ROW,
    "a,t,١,1,1": MALFORMED_ROW,
    'a,t,1,"2,5",1': MALFORMED_ROW,
    'a"b,t,1,1,1': MALFORMED_ROW,
    '"a"b,t,1,1,1': MALFORMED_ROW,
    'a,"t,1,1,1': MALFORMED_ROW,
    "a,t,1,1": MALFORMED_ROW,
    "a,t,1,1,1,": MALFORMED_ROW,
    " ": MALFORMED_ROW,
    HEADER: MALFORMED_ROW,
}


def make_operation(operation_id: int, **overrides) -> dict:
    return make_row(OPERATIONS, operation_id, **overrides)


def test_strict_parsing_quarantines_malformed_lines(spark, source_of, output):
    source = source_of(
        {
            DELIVERED_FILES: [
                make_delivery(
                    1, OPERATIONS, "\r\n".join([HEADER, *EXPECTED_ROWS_BY_LINE])
                )
            ]
        }
    )
    ingested_df = deliveries.csv_operation_ingest(spark, source, output)
    actual = values(
        ingested_df,
        "line_no",
        "unit_id",
        "operation_id",
        ACTUAL_CYCLE_TIME,
        "date_id",
        "is_malformed",
    )
    assert actual == [
        (line_no, *expected)
        for line_no, expected in enumerate(EXPECTED_ROWS_BY_LINE.values(), 2)
    ]
    quarantine_df = Workspace(spark, output).table("staged_operation").quarantine()
    reasons = dict(values(quarantine_df, "raw_line", REJECTION_REASON))
    assert reasons.keys() == {
        line
        for line, expected in EXPECTED_ROWS_BY_LINE.items()
        if expected == MALFORMED_ROW
    }
    assert reasons["a,t,+1,1,1"] == "operation_id: unreadable"


def test_each_file_is_parsed_with_its_own_header(spark, source_of):
    texts = [
        'operation_id,"operation_id"\n\n5,junk\n\n6,7',
        f'"{DOWNTIME}",Operation_Id\n,1\n',
        'operation_id,"unit_id\n1,a\n',
        "\n8\n",
        "operation_id",
        "",
        None,
    ]
    files = [
        make_delivery(file_id, OPERATIONS, text) for file_id, text in enumerate(texts)
    ]
    source = source_of(
        {DELIVERED_FILES: [*files, make_delivery(9, DEFECTS, "operation_id\n1")]}
    )
    ingested_df = deliveries.csv_operation_ingest(spark, source)
    assert values(
        ingested_df, "file_id", "line_no", "operation_id", DOWNTIME, "is_malformed"
    ) == [
        (0, 3, 5, 0.0, False),
        (0, 5, 6, 0.0, False),
        (1, 2, None, None, False),
        (2, 2, None, None, True),
        (3, 2, None, 0.0, False),
    ]


def test_directory_is_ingested_incrementally(spark, tmp_path, output):
    source = str(tmp_path / "source")
    landing_dir = Path(source, DELIVERED_FILES.name, OPERATIONS.name)
    (landing_dir / "2026-01-01").mkdir(parents=True)
    file_names = ["shift [1] 50%.csv", "2026-01-01/b.csv", "shift [1] 50%.csv"]
    for key, file_name in zip((1, 2, 30), file_names, strict=True):
        (landing_dir / file_name).write_text(
            csv_text(OPERATIONS, [make_operation(key)])
        )
        ingested_df = deliveries.csv_operation_ingest(spark, source, output)
    assert values(ingested_df, "operation_id", "is_malformed") == [
        (1, False),
        (2, False),
        (30, False),
    ]
    assert (
        Plant(spark, source).delivered_files(OPERATIONS, seen=ingested_df).inputFiles()
        == []
    )
    assert deliveries.csv_operation_ingest(spark, source, output).count() == 3


APPENDED_FILES = {
    "empty": [make_delivery(1, OPERATIONS, []), make_delivery(2, OPERATIONS, None)],
    "malformed": [
        make_delivery(
            3, OPERATIONS, csv_text(OPERATIONS, [make_operation(30)]) + "junk"
        )
    ],
    "invalid": [
        make_delivery(4, OPERATIONS, [make_operation(1), make_operation(41, actual=-1)])
    ],
    "duplicate": [
        make_delivery(
            5, OPERATIONS, [make_operation(1), make_operation(50, unit_id="stranger")]
        ),
        make_delivery(6, OPERATIONS, [make_operation(60), make_operation(60)]),
        make_delivery(0, OPERATIONS, [make_operation(30)], hour=1),
        make_delivery(10, OPERATIONS, [make_operation(90)]),
    ],
    "orphan": [
        make_delivery(
            8, OPERATIONS, [make_operation(80), make_operation(81, unit_id="CAR-1")]
        )
    ],
    "loaded": [
        make_delivery(
            9, OPERATIONS, [make_operation(90), make_operation(91, date_id=0)]
        )
    ],
}


def make_plant_with_files(files: list[dict]) -> dict:
    return {
        UNITS: [make_row(UNITS)],
        OPERATIONS: [make_operation(1)] * 2,
        DELIVERED_FILES: files,
    }


def assert_appended_once(spark, load_log_df, output):
    expected_statuses = {
        file["file_id"]: status
        for status, files in APPENDED_FILES.items()
        for file in files
    }
    assert values(load_log_df, "file_id", "status") == sorted(expected_statuses.items())
    operations_df = Workspace(spark, output).plant_table(OPERATIONS).read()
    assert values(operations_df, "operation_id") == [1, 90, 91]
    assert sum(values(load_log_df, "n_appended")) == 2


@pytest.mark.parametrize("table", ["operation_load_log", OPERATIONS.name])
def test_append_is_atomic_and_idempotent_after_failure(spark, source_of, output, table):
    source = source_of(
        make_plant_with_files(
            [file for files in APPENDED_FILES.values() for file in files]
        )
    )
    with stopped_at(f"/{table}/", "-append", "_PUBLISHED"):
        deliveries.warehouse_append(spark, source, output)
    for _ in range(2):
        assert_appended_once(
            spark, deliveries.warehouse_append(spark, source, output), output
        )


def test_append_tracks_rejected_files_across_runs(spark, source_of, output):
    files = [file for files in APPENDED_FILES.values() for file in files]
    for batch in (files[:3], files[3:]):
        load_log_df = deliveries.warehouse_append(
            spark, source_of(make_plant_with_files(batch)), output
        )
    assert_appended_once(spark, load_log_df, output)


def test_merge_keeps_latest_valid_record_and_compares_with_original(
    spark, source_of, output
):
    files = [
        make_delivery(
            9, OPERATIONS, [make_operation(1, actual=1), make_operation(2, actual=2)]
        ),
        make_delivery(
            5,
            OPERATIONS,
            [make_operation(1), make_operation(3), make_operation(3, actual=3)],
            hour=1,
        ),
        make_delivery(6, OPERATIONS, [make_operation(2, actual=-2)], hour=2),
    ]
    existing_rows = [make_operation(key) for key in (1, 2, 4)]
    for file in files:
        source = source_of({OPERATIONS: existing_rows, DELIVERED_FILES: [file]})
        merged_df = deliveries.operation_corrections_merge(spark, source, output)
    assert values(
        merged_df, "operation_id", ACTUAL_CYCLE_TIME, "merge_action", "source_file_id"
    ) == [
        (1, 20.0, "unchanged", 5),
        (2, 2.0, "updated", 9),
        (3, 3.0, "inserted", 5),
        (4, 20.0, "unchanged", None),
    ]
    quarantine_df = (
        Workspace(spark, output).table(f"{OPERATIONS.name}_correction").quarantine()
    )
    assert values(quarantine_df, "file_id", REJECTION_REASON) == [
        (6, f"{ACTUAL_CYCLE_TIME}: non_negative")
    ]


@pytest.mark.parametrize(
    "name", ["operation_corrections_merge", "defect_corrections_merge"]
)
def test_merge_is_idempotent_and_order_independent(spark, source_of, output, name):
    plant = make_messy_plant(seed=2)
    files = plant[DELIVERED_FILES]
    for batch in (files[20:], files[:30], files[5:25]):
        source = source_of(plant | {DELIVERED_FILES: batch})
        merged_df = getattr(deliveries, name)(spark, source, output)
    assert_results_equal(merged_df, run_named_query(connect(source_of(plant)), name))


def test_failed_merge_leaves_warehouse_readable(spark, source_of, output):
    files = [
        make_delivery(1, OPERATIONS, [make_operation(1, actual=99), make_operation(7)])
    ]
    source = source_of(three_cars() | {DELIVERED_FILES: files})
    warehouse_load(spark, source, output)
    with stopped_at("-upsert", "_PUBLISHED"):
        deliveries.operation_corrections_merge(spark, source, output)
    assert_results_equal(
        Plant(spark, f"{output}/warehouse").operations, Plant(spark, source).operations
    )
    deliveries.operation_corrections_merge(spark, source, output)
    merged_rows = values(
        Plant(spark, f"{output}/warehouse").operations,
        "operation_id",
        ACTUAL_CYCLE_TIME,
    )
    assert (len(merged_rows), merged_rows[0]) == (7, (1, 99.0))


def assert_equals_full_recomputation(spark, source, output):
    workspace = Workspace(spark, output)
    merged_tables = {
        spec: workspace.plant_table(spec).read() for spec in (OPERATIONS, DEFECTS)
    }
    recomputed_df = units.finalize(Plant(spark, source).with_tables(merged_tables))
    assert_results_equal(
        workspace.table("finalized_unit", "unit_id").read(), recomputed_df
    )


def test_reassigning_defect_twice_updates_each_affected_unit(spark, source_of, output):
    scrap_defect = three_cars()[DEFECTS][2]
    for hour, unit_id in enumerate(["car-2", "car-1"]):
        files = [
            make_delivery(hour, DEFECTS, [scrap_defect | {"unit_id": unit_id}], hour)
        ]
        source = source_of(three_cars() | {DELIVERED_FILES: files})
        changes_df = deliveries.unit_refinalize(spark, source, output)
        assert_equals_full_recomputation(spark, source, output)
    assert values(changes_df, "unit_id", "old_qc_status", "new_qc_status") == [
        ("car-1", "Pass", "Fail"),
        ("car-2", "Fail", "Rework"),
    ]
    last_upsert = max(Path(output, "warehouse", "finalized_unit").glob("*-upsert"))
    assert values(spark.read.parquet(str(last_upsert)), "unit_id") == ["car-1", "car-2"]


def test_refinalize_applies_changes_from_standalone_jobs(spark, source_of, output):
    scrap_defect = three_cars()[DEFECTS][2]
    new_operation = make_operation(7, unit_id="car-2", actual=60)
    unit_finalize(spark, source_of(three_cars()), output)
    for hour, unit_id in enumerate(["stranger", "car-1"]):
        files = [
            make_delivery(hour, DEFECTS, [scrap_defect | {"unit_id": unit_id}], hour)
        ]
        files.append(make_delivery(9, OPERATIONS, [new_operation]))
        source = source_of(three_cars() | {DELIVERED_FILES: files})
        deliveries.defect_corrections_merge(spark, source, output)
    deliveries.warehouse_append(spark, source, output)

    changes_df = deliveries.unit_refinalize(spark, source_of(three_cars()), output)
    assert values(changes_df, "unit_id", "new_qc_status", "new_total_cost") == [
        ("car-1", "Fail", 955.83),
        ("car-2", "Rework", 697.5),
        ("car-3", "Pass", 532.5),
    ]
    assert_equals_full_recomputation(spark, source, output)
    assert deliveries.unit_refinalize(spark, source, output).isEmpty()


@pytest.mark.parametrize("table", ["finalized_unit", DEFECTS.name, "unfinished_unit"])
def test_refinalize_resumes_after_failure(spark, messy_source, output, table):
    marker = "_PUBLISHED" if table == "unfinished_unit" else "-upsert"
    with stopped_at(f"/{table}/", marker, "_PUBLISHED"):
        deliveries.unit_refinalize(spark, messy_source, output)
    changes_df = deliveries.unit_refinalize(spark, messy_source, output)
    assert not changes_df.isEmpty()
    assert_results_equal(
        changes_df, run_named_query(connect(messy_source), "unit_refinalize")
    )
    assert_equals_full_recomputation(spark, messy_source, output)
