"""Incremental updates to fact tables and finalized cars from delivered CSV files.

Each job updates the tables in ``output``. A missing table is initialized from the deduplicated
source rows, without validation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.frames import create_local_dataframe, union_all
from taktline.functions.parallel import run_concurrently
from taktline.operators import corrections, finalized, units
from taktline.plans.costing import UNFINISHED_UNITS_TABLE
from taktline.settings import DEFAULTS, Settings
from taktline.sources.deliveries import parse_deliveries
from taktline.sources.folders import materialize
from taktline.sources.plant import Plant
from taktline.sources.schema import DEFECTS, OPERATIONS, TableSpec
from taktline.sources.tables import REJECTION_REASON, WriteMode, Table
from taktline.sources.workspace import Workspace


def csv_operation_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest delivered operation files into a staging table, flagging malformed lines.

    Files come from the rows of the ``raw_csv_file`` table, or from anywhere under the
    ``raw_csv_file/fact_station_operation`` directory. Files that are already staged are skipped.
    Malformed lines are quarantined with their file, line number and raw text.
    """
    staging = _stage_new_files(Plant(spark, source, settings), Workspace(spark, output))
    columns = ["file_id", "line_no", *OPERATIONS.data_columns]
    return union_all(
        df.select(*columns, F.lit(is_malformed).alias("is_malformed"))
        for df, is_malformed in ((staging.read(), False), (staging.quarantine(), True))
    )


def warehouse_append(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append delivered operation files to the operation table, accepting or rejecting each in full.

    A file's status is logged before its rows are appended and is never updated, and rows already
    in the table are skipped. Rerunning an interrupted job therefore completes the load without
    creating duplicates. Returns the load log.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    staging, target = run_concurrently(
        spark,
        [
            partial(_stage_new_files, plant, workspace),
            partial(_get_target_table, plant, workspace, OPERATIONS),
        ],
    )
    staged_lines = staging.read()
    plant = workspace.overlay(plant)
    load_log = workspace.table("operation_load_log", "file_id")
    files = plant.delivered_files(OPERATIONS).select("file_id")
    pending_files = (
        files.join(load_log.read(), "file_id", "left_anti")
        if load_log.exists()
        else files
    )
    load_log.append(
        corrections.validate_files(
            pending_files, staged_lines, staging.quarantine(), plant
        )
    )

    loaded_files = load_log.read().filter(F.col("status") == "loaded")
    accepted_rows = corrections.filter_lines_by_files(
        loaded_files, staged_lines
    ).select(*OPERATIONS.columns)
    new_rows = corrections.filter_new_rows(
        accepted_rows, plant.operations, OPERATIONS.key
    )
    finalized.write_tracked_facts(workspace, target, new_rows, WriteMode.APPEND)
    return load_log.read()


def operation_corrections_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert late-arriving and corrected operations, keeping the last delivered line per key.

    Returns the merged table, with each row's merge action and source file ID.
    """
    merged = _merge_new_files(
        Plant(spark, source, settings), Workspace(spark, output), OPERATIONS
    )
    return merged.select(*OPERATIONS.data_columns, "merge_action", "source_file_id")


def defect_corrections_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert late-arriving defects and changed dispositions from delivered files.

    Returns the merged defect table, with each row's merge action.
    """
    merged = _merge_new_files(
        Plant(spark, source, settings), Workspace(spark, output), DEFECTS
    )
    return merged.select(*DEFECTS.data_columns, "merge_action")


def unit_refinalize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply delivered corrections and refinalize only the affected cars.

    Every merge and append, even when run standalone, queues the cars referenced by the old and new
    versions of its rows, and this job processes that queue. Returns each car whose cost, status or
    end date changed, with its old and new values. Rerunning an interrupted job returns the result
    that the interrupted run would have returned.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    warehouse_plant = Plant(spark, workspace.warehouse.path, settings)
    finalized_table = workspace.table(finalized.FINALIZED_UNITS, "unit_id")
    if not finalized_table.exists() or finalized.has_untracked_changes(
        finalized_table, warehouse_plant
    ):
        all_cars = units.finalize(workspace.overlay(plant))
        finalized.publish(
            finalized_table,
            all_cars,
            WriteMode.REPLACE,
            finalized.get_input_versions(warehouse_plant),
        )
    pending_table = workspace.table(finalized.PENDING_UNITS)
    empty_df = create_local_dataframe(spark, [], "unit_id string")
    if not pending_table.exists():
        pending_table.replace(empty_df)
    run_concurrently(
        spark,
        [
            partial(_merge_new_files, plant, workspace, spec)
            for spec in (OPERATIONS, DEFECTS)
        ],
    )

    affected_ids = materialize(pending_table.read().distinct())
    refinalized = materialize(
        units.finalize(units.filter_to_serials(workspace.overlay(plant), affected_ids))
    )
    previous = corrections.get_matching_stored_rows(
        affected_ids, finalized_table.read(), "unit_id"
    )
    # The label preserves the changes recorded by a run interrupted after it updated the cars.
    changes = workspace.table("unit_change").replace(
        units.find_outcome_changes(previous, refinalized),
        label=pending_table.changes()[-1].folder.name,
    )
    finalized.publish(
        finalized_table,
        refinalized,
        WriteMode.UPSERT,
        finalized.get_input_versions(warehouse_plant),
    )
    workspace.table(UNFINISHED_UNITS_TABLE).replace(
        units.get_unfinished_cars(finalized_table.read())
    )
    pending_table.replace(empty_df)
    return changes


def _merge_new_files(plant: Plant, workspace: Workspace, spec: TableSpec) -> DataFrame:
    """Upsert the valid lines from unprocessed files and quarantine the invalid ones.

    Files are marked as processed only after the table is updated, and the upsert is idempotent.
    """
    correction_log = workspace.table(f"{spec.name}_correction")
    parsed = parse_deliveries(
        plant.delivered_files(spec, _get_processed_file_ids(correction_log)), spec
    )
    staged_batch, target = run_concurrently(
        plant.spark,
        [
            partial(
                correction_log.stage,
                corrections.with_rule_violations(parsed, spec),
                WriteMode.APPEND,
            ),
            partial(_get_target_table, plant, workspace, spec),
        ],
    )
    valid_lines = staged_batch.written().filter(F.col(REJECTION_REASON).isNull())
    upsert_rows = corrections.build_upsert_rows(valid_lines, target.read(), spec)
    finalized.write_tracked_facts(workspace, target, upsert_rows, WriteMode.UPSERT)
    staged_batch.publish()
    correction_log.compact_if_due()
    merged = corrections.with_provenance(target.read(), spec)
    return merged.withColumn("merge_action", corrections.merge_action(spec))


def _get_target_table(plant: Plant, workspace: Workspace, spec: TableSpec) -> Table:
    table = workspace.plant_table(spec)
    if not table.exists():
        table.replace(plant.distinct(spec))
    return table


def _get_processed_file_ids(table: Table) -> DataFrame | None:
    if not table.exists():
        return None
    return union_all([table.read(), table.quarantine()]).select("file_id").distinct()


def _stage_new_files(plant: Plant, workspace: Workspace) -> Table:
    staging = workspace.table("staged_operation")
    files = plant.delivered_files(OPERATIONS, _get_processed_file_ids(staging))
    staging.append(parse_deliveries(files, OPERATIONS))
    return staging
