"""Tests that monitors match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from taktline import Plant, Workspace
from taktline.operators.controls import summarize_arrivals
from taktline.operators.risk import rule
from taktline.plans.line import vw_oee_daily
from taktline.plans.warehouse import (
    csv_table_export,
    warehouse_load,
    warehouse_sql_query,
)
from taktline.settings import DEFAULTS
from taktline.sources import folders
from taktline.sources.folders import HadoopPath
from taktline.sources.schema import (
    DEFECTS,
    OPERATIONS,
    PARTS,
    STATIONS,
    SUPPLIERS,
    UNITS,
    WORKERS,
)
from taktline.streaming import backfill, monitors
from taktline.streaming.feeds import Feed
from taktline.streaming.runner import (
    process_available_files,
    get_journal,
    start_monitors,
)
from tests.comparison import assert_results_equal, connect, run_named_query
from tests.factory import (
    NOON,
    make_messy_plant,
    make_row,
    three_cars,
    values,
    write_plant,
    write_rows,
)
from tests.stops import stopped_at

JOBS = {
    "stream_operation_ingest": monitors.OPERATION_INGEST,
    "stream_oee_daily": monitors.OEE_DAILY,
    "stream_unit_progress": monitors.UNIT_PROGRESS,
    "stream_downtime_windows": monitors.DOWNTIME_PERIODS,
    "stream_risk_alerts": monitors.RISK_ALERTS,
    "stream_defect_match": monitors.DEFECT_MATCH,
}


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(HadoopPath(spark, str(tmp_path / "feed")))


@pytest.fixture
def deliver(tmp_path):
    def write_feed_file(table, name, rows) -> None:
        write_rows(tmp_path / "sending.parquet", table, rows)
        (tmp_path / "feed" / table.name).mkdir(parents=True, exist_ok=True)
        (tmp_path / "sending.parquet").rename(
            tmp_path / "feed" / table.name / f"{name}.parquet"
        )

    return write_feed_file


def test_monitors_sharing_a_journal_match_batch_results_on_out_of_order_feed(
    spark, messy_source, feed, deliver, output
):
    plant = Plant(spark, messy_source)
    workspace = Workspace(spark, output)
    for batch_index in (0, 1):
        for table in (OPERATIONS, DEFECTS):
            rows = make_messy_plant(seed=1)[table]
            random.Random(0).shuffle(rows)
            deliver(table, batch_index, rows[batch_index::2])
        process_available_files(list(JOBS.values()), plant, feed, workspace)

    assert_results_equal(get_journal(workspace).history(OPERATIONS), plant.operations)
    for name, monitor in JOBS.items():
        table = monitor.table(workspace)
        result_df = table.read()
        if monitor is monitors.OPERATION_INGEST:
            result_df = summarize_arrivals(
                result_df, table.quarantine(), plant.settings.calendar
            )
        assert not result_df.isEmpty()
        assert_results_equal(result_df, run_named_query(connect(messy_source), name))


@pytest.mark.parametrize("name", JOBS)
def test_backfill_processes_new_rows_after_interrupted_and_completed_runs(
    spark, tmp_path, output, name
):
    tables = make_messy_plant(seed=1)
    source = tmp_path / "source"

    def run_backfill(fraction: float):
        facts = {
            t: tables[t][: int(len(tables[t]) * fraction)]
            for t in (OPERATIONS, DEFECTS)
        }
        return getattr(backfill, name)(
            spark, write_plant(source, tables | facts), output
        )

    with stopped_at("-batch0/_PUBLISHED"):
        run_backfill(0.3)
    # This time the micro-batch is published, but the query fails before checkpointing it.
    with stopped_at("-batch1/_PUBLISHED", after_writing=True):
        run_backfill(0.6)
    assert_results_equal(
        getattr(backfill, name)(spark, str(source), output),
        run_named_query(connect(source), name),
    )
    assert_results_equal(run_backfill(1), run_named_query(connect(source), name))


def test_backfill_processes_facts_exactly_once_in_multiple_batches(
    spark, small_source, output
):
    for _ in range(2):
        backfill.stream_operation_ingest(spark, small_source, output)
        assert (
            len(monitors.OPERATION_INGEST.table(Workspace(spark, output)).changes())
            == 3
        )
        assert len(list(Path(output, "journal", OPERATIONS.name).iterdir())) == 1


def test_backfill_supports_csv_source(spark, three_car_source, output):
    csv_table_export(spark, three_car_source, output)
    daily_oee = backfill.stream_oee_daily(spark, f"{output}/tables")
    assert_results_equal(
        daily_oee, run_named_query(connect(three_car_source), "stream_oee_daily")
    )


def test_live_query_buffers_defect_until_operations_arrive(
    spark, source_of, feed, deliver, output
):
    workspace = Workspace(spark, output)
    queries = start_monitors(
        [monitors.OEE_DAILY], Plant(spark, source_of({})), feed, workspace, "1 second"
    )

    def ingest_and_read_oee(table, rows) -> list:
        deliver(table, "file", rows)
        for query in queries:
            query.processAllAvailable()
        return values(
            monitors.OEE_DAILY.table(workspace).read(), "n_ops", "n_defects", "oee"
        )

    try:
        assert ingest_and_read_oee(DEFECTS, [make_row(DEFECTS)]) == []
        assert ingest_and_read_oee(
            OPERATIONS, [make_row(OPERATIONS, 1), make_row(OPERATIONS, 2)]
        ) == [(2, 1, 0.5)]
    finally:
        for query in queries:
            query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_alerts_include_units_added_after_initial_load(
    spark, source_of, feed, deliver, output
):
    workspace = Workspace(spark, output)
    settings = DEFAULTS.override(monitoring={"alert_threshold": 0.005})
    warehouse_load(
        spark, source_of({PARTS: [make_row(PARTS, complexity_score=10)]}), output
    )
    plant = Plant(spark, workspace.warehouse.path, settings)
    assert plant.units.isEmpty()
    workspace.plant_table(UNITS).append(
        Plant(spark, source_of({UNITS: [make_row(UNITS)]})).units
    )
    deliver(
        OPERATIONS,
        0,
        [make_row(OPERATIONS, 1), make_row(OPERATIONS, 2, unit_id="stranger")],
    )
    process_available_files([monitors.RISK_ALERTS], plant, feed, workspace)
    alerts = monitors.RISK_ALERTS.table(workspace).read()
    assert values(alerts, "operation_id", "risk_score") == [(1, 0.0054)]


def test_alerts_read_each_batch_once_and_clean_up_temp_files(
    spark, messy_source, output, tmp_path, no_broadcast, monkeypatch
):
    monkeypatch.setattr(folders, "_single_machine_root", lambda: str(tmp_path))
    plant = Plant(spark, messy_source)
    workspace = Workspace(spark, output)
    get_journal(workspace).add(OPERATIONS, plant.raw(OPERATIONS))
    query = monitors.RISK_ALERTS.follow(plant, workspace)
    query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == plant.operations.count()
    )
    assert not list(tmp_path.glob("*scratch*"))
    alerts = monitors.RISK_ALERTS.table(workspace).read()
    assert_results_equal(
        alerts, run_named_query(connect(messy_source), "stream_risk_alerts")
    )


@pytest.mark.parametrize("reliability", [60.0, None, 150.0, 900.0, float("nan")])
def test_risk_prefilter_does_not_drop_or_duplicate_alerts_for_edge_cases(
    spark, source_of, reliability
):
    columns = ("unit_id", "station_id", "worker_id", "shift_name", "downtime")
    cases = product(
        ["car-1", None], [1, 2, None], [1, 2, None], ["Night", None], [0, 5, None]
    )
    tables = {
        SUPPLIERS: [make_row(SUPPLIERS, reliability_score=reliability)],
        STATIONS: [
            make_row(STATIONS),
            make_row(STATIONS, station_type="Quality Check"),
        ],
        WORKERS: [
            make_row(WORKERS, skill_level=skill) for skill in ("Junior", "Mid", None)
        ],
        UNITS: [make_row(UNITS)] * 2,
        OPERATIONS: [
            make_row(OPERATIONS, n, **dict(zip(columns, case)))
            for n, case in enumerate(cases)
        ],
    }
    plant = Plant(spark, source_of(tables))
    threshold = 0.0075
    prefiltered_df = rule.prefilter_operations_by_risk(plant, threshold)
    actual_df, expected_df = (
        rule.score_operations(input_plant)
        .filter(rule.round_score() >= threshold)
        .select("operation_id", "risk_score")
        for input_plant in (
            plant.with_tables({OPERATIONS: prefiltered_df}, unique=True),
            plant,
        )
    )
    assert 0 < prefiltered_df.count() < len(tables[OPERATIONS])
    assert_results_equal(actual_df, expected_df)


def test_batch_without_risky_operations_creates_empty_alert_table(
    spark, source_of, output
):
    source = source_of({OPERATIONS: [make_row(OPERATIONS)]})
    assert backfill.stream_risk_alerts(spark, source, output).isEmpty()


def test_monitor_rejects_existing_table_without_checkpoint(spark, source_of, output):
    workspace = Workspace(spark, output)
    monitors.RISK_ALERTS.table(workspace).append(spark.range(1), "batch0")
    with pytest.raises(FileNotFoundError, match="cannot resume"):
        monitors.RISK_ALERTS.follow(Plant(spark, source_of({})), workspace)


def test_late_arriving_rows_update_backfilled_defect_matches(
    spark, source_of, feed, deliver, output, no_broadcast
):
    month_later = NOON + timedelta(days=30)
    unmatched_defects = [
        make_row(DEFECTS, key, operation_id=7) for key in range(100, 600)
    ]
    source = source_of(
        {
            OPERATIONS: [make_row(OPERATIONS, 2, received_at=month_later)],
            DEFECTS: unmatched_defects,
        }
    )
    assert set(
        values(backfill.stream_defect_match(spark, source, output), "is_matched")
    ) == {False}

    deliver(
        OPERATIONS,
        0,
        [make_row(OPERATIONS, 7, received_at=NOON + timedelta(hours=168))],
    )
    late_defect = make_row(
        DEFECTS, 2, operation_id=2, received_at=month_later - timedelta(hours=30)
    )
    deliver(
        DEFECTS,
        0,
        [make_row(DEFECTS, 1, operation_id=2), late_defect, unmatched_defects[0]],
    )
    workspace = Workspace(spark, output)
    process_available_files(
        [monitors.DEFECT_MATCH], Plant(spark, source), feed, workspace
    )
    assert values(
        monitors.DEFECT_MATCH.table(workspace).read(), "defect_id", "lag_seconds"
    ) == [
        (1, None),
        (2, -30 * 3600),
        *[(key, -168 * 3600) for key in range(100, 600)],
    ]


def test_streamed_operations_appear_in_views_after_validation(
    spark, source_of, feed, deliver, output
):
    source = source_of(three_cars())
    workspace = Workspace(spark, output)
    warehouse_load(spark, source, output)
    incoming_rows = [
        make_row(OPERATIONS, 1),
        make_row(OPERATIONS, 8),
        make_row(OPERATIONS, 9, unit_id="stranger"),
    ]
    deliver(OPERATIONS, 0, incoming_rows)
    process_available_files(
        [monitors.OPERATION_INGEST], Plant(spark, source), feed, workspace
    )
    warehouse_path = workspace.warehouse.path
    live_operations = warehouse_sql_query(
        spark.newSession(), warehouse_path, sql="FROM live_operation"
    )
    assert live_operations.count() == 3
    orphan_outcome = ("unit_id: foreign_key", 1)
    for expected in ([("merged", 1), orphan_outcome], [orphan_outcome]):
        outcomes = backfill.live_operation_merge(spark, source, output)
        assert values(outcomes, "outcome", "n_operations") == expected
        assert sum(values(vw_oee_daily(spark, warehouse_path), "n_ops")) == 7
