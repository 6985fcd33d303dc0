"""Load, audit and margin jobs for plant CSV data in the normalized layout."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.frames import union_all
from taktline.functions.parallel import run_concurrently
from taktline.operators import audits, margins, units, views
from taktline.operators.loading import StagedLoad
from taktline.operators.screening import POSITION_COLUMN
from taktline.settings import DEFAULTS, Settings
from taktline.sources import normalized as layout
from taktline.sources.deliveries import parse_deliveries, parse_large_files
from taktline.sources.folders import HadoopPath, materialize, new_scratch_folder
from taktline.sources.plant import Plant
from taktline.sources.schema import TableSpec
from taktline.sources.tables import RAW_LINE, REJECTION_REASON
from taktline.sources.workspace import Report, Workspace

_FILE_TABLES = (layout.MASTER_FILES, layout.FACT_FILES)
_UNIT_AND_PARENT_TABLES = (
    layout.DATES,
    layout.MODELS,
    layout.TRIM_LEVELS,
    layout.COLORS,
    layout.UPHOLSTERY,
    layout.SHIFTS,
    layout.ORDERS,
    layout.UNITS,
)


def normalized_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Reset the warehouse and load the sixteen normalized tables from CSV.

    Files are read from the rows of ``normalized_master_file`` and ``normalized_fact_file``, or from
    ``<table>.csv``, which may be a file or a directory. Malformed lines and rows that violate a
    row, unique key or foreign key constraint are quarantined. On a primary key conflict, the first
    row is kept. With ``strict``, any violation fails the job and nothing is published.

    After the load, the tables and the five views can be queried by name in SQL. The views expose
    the stored unit totals.
    """
    workspace = Workspace(spark, output)
    load = _stage_tables(Plant(spark, source, settings), workspace, layout.TABLES)
    summary = load.summary(strict=strict)
    load.publish()
    views.register_catalog(Plant(spark, workspace.warehouse.path, settings))
    return summary


def stored_unit_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit each unit's stored totals, status and end date against its facts and the calendar.

    ``source`` is a warehouse written by :func:`normalized_load` and is not modified. If it points
    to raw plant files instead, they are first loaded into a scratch warehouse. End dates are
    computed from the plant's own calendar, so dates missing from it are skipped.
    """
    plant = _load_plant(Plant(spark, source, settings), layout.TABLES)
    mismatches = audits.find_booking_mismatches(
        plant.booked_units, units.finalize(plant)
    )
    return Workspace(spark, output).finding("stored_unit_audit").replace(mismatches)


def option_margin_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the margin over stored cost by model, trim, color and upholstery.

    ``source`` is a normalized warehouse or raw plant files, as in :func:`stored_unit_audit`.
    """
    plant = _load_plant(Plant(spark, source, settings), _UNIT_AND_PARENT_TABLES)
    margins_df = margins.option_margins(
        lambda spec: plant.stored_table(spec.name, spec.key).read()
    )
    return Workspace(spark, output).save_reports(
        Report("option_margin", margins_df, margins.VARIANT_KEY)
    )[0]


def _load_plant(plant: Plant, tables: Sequence[TableSpec]) -> Plant:
    if plant.supplied_calendar is not None:
        return plant
    scratch = Workspace(plant.spark, new_scratch_folder(plant.spark).path)
    _stage_tables(plant, scratch, tables).publish()
    return Plant(plant.spark, scratch.warehouse.path, plant.settings)


def _stage_tables(
    plant: Plant, workspace: Workspace, tables: Sequence[TableSpec]
) -> StagedLoad:
    if not any(map(plant.raw_file, (*_FILE_TABLES, layout.MODELS))):
        raise FileNotFoundError(
            f"{plant.folder} holds no plant in the normalized layout"
        )
    foreign_keys = {spec: layout.get_foreign_keys(spec) for spec in tables}
    parsed_dfs = run_concurrently(
        plant.spark, [partial(_parse_table_lines, plant, spec) for spec in tables]
    )
    return StagedLoad.write(
        workspace, foreign_keys, dict(zip(tables, parsed_dfs, strict=True))
    )


def _parse_table_lines(plant: Plant, table: TableSpec) -> DataFrame:
    """Parse a table's files once and materialize the typed rows with file and line positions."""
    file_dfs = [plant.raw(spec) for spec in _FILE_TABLES if plant.raw_file(spec)]
    if file_dfs:
        files = union_all(file_dfs).withColumn(
            "delivered_at", F.lit(None).cast("timestamp_ntz")
        )
        lines = parse_deliveries(files, table)
    else:
        lines = parse_large_files(
            HadoopPath(plant.spark, plant.folder) / f"{table.name}.csv", table
        )
    position = F.struct("file_id", "line_no").alias(POSITION_COLUMN)
    return materialize(
        lines.select(*table.columns, RAW_LINE, REJECTION_REASON, position)
    )
