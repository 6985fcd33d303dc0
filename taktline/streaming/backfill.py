"""Backfill the monitor tables from the fact data in a source folder.

Each job streams the source files in place and stores its checkpoints in ``output``, so an
interrupted job can resume, later runs are incremental, and a live feed can continue from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.operators.controls import summarize_arrivals
from taktline.operators.corrections import filter_new_rows
from taktline.operators.finalized import write_tracked_facts
from taktline.operators.screening import validate_rows
from taktline.settings import DEFAULTS, Settings
from taktline.sources import normalized
from taktline.sources.folders import HadoopPath
from taktline.sources.plant import Plant
from taktline.sources.schema import DATES, OPERATIONS, get_foreign_keys
from taktline.sources.tables import N_COPIES, REJECTION_REASON, WriteMode, Table
from taktline.sources.workspace import Workspace
from taktline.streaming import monitors
from taktline.streaming.feeds import Feed
from taktline.streaming.runner import Monitor, process_available_files, get_journal


def stream_operation_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest and deduplicate the operation feed, quarantining invalid rows.

    Returns the counts of accepted, quarantined and late operations per arrival date.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    table = replay(monitors.OPERATION_INGEST, plant, workspace)
    return summarize_arrivals(table.read(), table.quarantine(), settings.calendar)


def stream_oee_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update daily OEE per station from the operation and defect streams."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    return replay(monitors.OEE_DAILY, plant, workspace).read()


def stream_unit_progress(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each car's progress along the line and the number of stations it has skipped."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    return replay(monitors.UNIT_PROGRESS, plant, workspace).read()


def stream_downtime_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate downtime and availability per station over sliding seven-day windows."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    return replay(monitors.DOWNTIME_PERIODS, plant, workspace).read()


def stream_risk_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score incoming operations and emit one inspection alert per high-risk operation."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    return replay(monitors.RISK_ALERTS, plant, workspace).read()


def stream_defect_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join defects to operations as both arrive, identifying the worker on each operation."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    return replay(monitors.DEFECT_MATCH, plant, workspace).read()


def live_operation_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge new streamed operations into the warehouse fact table used by views and reports.

    Reads the operations already ingested into ``output``, backfilling from the source first if the
    live table does not exist. Operations with an unknown car, station or worker are deferred to a
    later run. Returns the count of merged operations and the deferred counts per rejection reason.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    live_table = monitors.OPERATION_INGEST.table(workspace)
    target = workspace.plant_table(OPERATIONS)
    if not live_table.exists():
        replay(monitors.OPERATION_INGEST, plant, workspace)
    new_operations = live_table.read()
    current_plant = workspace.overlay(plant)
    if target.exists():
        new_operations = filter_new_rows(new_operations, target.read(), OPERATIONS.key)
    foreign_keys = [key for key in get_foreign_keys(OPERATIONS) if key.parent != DATES]
    parent_tables = {key: current_plant.distinct(key.parent) for key in foreign_keys}
    validated = validate_rows(
        new_operations, OPERATIONS, parent_tables, settings.calendar
    )
    # A filter on the rejection reason alone is pushed below the shuffle and re-evaluates the rules.
    # That is worthwhile for the few deferred rows, but not for the valid ones.
    n_valid = F.when(F.col(REJECTION_REASON).isNull(), F.col(N_COPIES))
    valid = (
        validated.withColumn(N_COPIES, n_valid)
        .dropna(subset=N_COPIES)
        .select(*OPERATIONS.columns)
    )
    deferred = validated.filter(F.col(REJECTION_REASON).isNotNull()).select(
        F.col(REJECTION_REASON).alias("outcome")
    )
    merged = write_tracked_facts(workspace, target, valid, WriteMode.APPEND)
    outcomes = deferred.union(merged.select(F.lit("merged")))
    return outcomes.groupBy("outcome").agg(F.count("*").alias("n_operations"))


def replay(monitor: Monitor, plant: Plant, workspace: Workspace) -> Table:
    """Run a monitor over the plant's fact data.

    Sources other than flat Parquet are loaded into the journal in a single batch.
    """
    files = [plant.raw_file(spec) for spec in monitor.feeds]
    is_parquet = all(file and file.name.endswith(".parquet") for file in files)
    if is_parquet and not plant.raw_file(normalized.MODELS):
        feed = Feed(HadoopPath(plant.spark, str(plant.folder)), ".parquet")
        process_available_files([monitor], plant, feed, workspace)
    else:
        for spec in monitor.feeds:
            get_journal(workspace).add(spec, plant.raw(spec))
        monitor.follow(plant, workspace).awaitTermination()
    return monitor.table(workspace)
