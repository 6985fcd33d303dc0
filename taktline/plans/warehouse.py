"""Jobs that validate the raw tables, load them into the warehouse and query them with SQL."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.columns import map_values
from taktline.functions.frames import create_local_dataframe
from taktline.functions.parallel import run_concurrently
from taktline.operators import audits, constraints, controls, defects, views
from taktline.operators.dimensions import calendar_days
from taktline.operators.loading import StagedLoad
from taktline.settings import DEFAULTS, Settings
from taktline.sources.csv_tables import write_csv
from taktline.sources.folders import materialize
from taktline.sources.plant import Plant
from taktline.sources.schema import DATES, PLANT_TABLES, TableSpec, get_foreign_keys
from taktline.sources.tables import REJECTION_REASON, WriteMode
from taktline.sources.workspace import Report, Workspace
from taktline.streaming.monitors import MONITORS

REPAIRS_BY_STATION_TYPE_SQL = """
SELECT station_type,
       resolution,
       count(*) AS n_defects,
       double(sum(CAST(rework_cost AS DECIMAL(18, 2)))) AS total_rework_cost,
       double(sum(CAST(rework_time_minutes AS DECIMAL(18, 2)))) AS total_rework_minutes
FROM vw_defect_pareto
GROUP BY station_type, resolution
"""


def warehouse_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Reset the warehouse and load every raw table, enforcing its constraints.

    Exact duplicates are dropped. Malformed CSV lines and rows that violate a row, unique key or
    foreign key constraint are quarantined per table with a rejection reason. Values are never
    corrected. All tables are staged and then published in one step, which also drops tables derived
    from the previous load. With ``strict``, any violation leaves the existing warehouse unchanged.
    Returns the raw, duplicate, rejected and loaded row counts for each table.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)

    def read_and_count(spec: TableSpec) -> tuple[DataFrame, int]:
        df = plant.unchecked(spec)
        # Fact tables are read more than once, so materialize them to avoid reparsing the CSV.
        df = materialize(df) if spec.is_fact and REJECTION_REASON in df.columns else df
        return df, df.count()

    input_dfs, row_counts = zip(
        *run_concurrently(
            spark, [partial(read_and_count, spec) for spec in PLANT_TABLES]
        )
    )
    foreign_keys = {spec: get_foreign_keys(spec) for spec in PLANT_TABLES}
    load = StagedLoad.write(
        workspace, foreign_keys, dict(zip(foreign_keys, input_dfs)), settings.calendar
    )
    # Raw counts come from the input and the rest from the output, so data loss is detectable.
    raw_counts = {
        spec.name: count for spec, count in zip(PLANT_TABLES, row_counts, strict=True)
    }
    summary = load.summary(strict=strict).select(
        "table_name",
        map_values("table_name", raw_counts).cast("long").alias("n_rows"),
        "n_repeated",
        (F.col("n_malformed") + F.col("n_rejected")).alias("n_rejected"),
        "n_loaded",
    )
    load.publish(
        workspace.plant_table(DATES).stage(calendar_days(plant), WriteMode.REPLACE)
    )

    table_names = [(name,) for name in workspace.table_names()]
    tables_df = create_local_dataframe(spark, table_names, "table_name string")
    top_parts = defects.top_parts(workspace.overlay(plant))
    workspace.save_reports(
        Report("warehouse_load", summary, ["table_name"]),
        Report("warehouse_tables", tables_df, ["table_name"]),
        Report("top_defect_parts", top_parts, defects.pareto_order()),
    )
    return summary


def check_row_constraints(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stored rows that violate each not-null, range and enum constraint.

    Use :func:`row_constraint_offenders` to list the violating rows.
    """
    return constraints.count_violations(Plant(spark, source, settings))


def row_constraint_offenders(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each row constraint violation with its row key, rule and invalid value."""
    return constraints.list_violations(Plant(spark, source, settings))


def check_unique_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting rows."""
    return constraints.find_duplicate_keys(Plant(spark, source, settings))


def check_foreign_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the orphaned rows and key values for each foreign key."""
    return constraints.count_orphans(Plant(spark, source, settings))


def check_fact_consistency(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count fact consistency violations: units vs. orders, defects vs. operations, and totals.

    Use :func:`fact_consistency_offenders` to list the violating rows.
    """
    return audits.count_consistency_violations(Plant(spark, source, settings))


def fact_consistency_offenders(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each fact consistency violation with its table, row key and rule."""
    return audits.find_consistency_violations(Plant(spark, source, settings))


def table_row_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the stored rows in each table, including duplicates."""
    plant = Plant(spark, source, settings)
    return controls.count_table_rows(
        {table.name: plant.raw(table) for table in PLANT_TABLES}
    )


def csv_table_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export every table as CSV to the ``tables`` directory, which can be reused as a source.

    Reads each export back with its declared schema and returns its row count and whether its
    checksum over all values matches the source.
    """
    plant = Plant(spark, source, settings)
    export_dir = Workspace(spark, output).tables
    exported_plant = Plant(spark, export_dir.path, settings)

    def export_and_verify(spec: TableSpec) -> tuple[str, int, bool]:
        write_csv(plant.raw(spec), (export_dir / f"{spec.name}.csv").path)
        expected, actual = (
            controls.checksum(dataset.raw(spec)).first()
            for dataset in (plant, exported_plant)
        )
        return spec.name, actual.n_rows, expected == actual

    results = run_concurrently(
        spark, [partial(export_and_verify, spec) for spec in PLANT_TABLES]
    )
    return create_local_dataframe(
        spark, results, "table_name string, n_rows long, is_identical boolean"
    )


def production_control_totals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute reconciliation totals for planned units, stoppages, defects and material spend."""
    return controls.control_totals(Plant(spark, source, settings))


def warehouse_sql_query(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    sql: str = REPAIRS_BY_STATION_TYPE_SQL,
) -> DataFrame:
    """Register the tables, calendar and reporting views, then run a Spark SQL statement.

    ``SHOW VIEWS`` lists the available names, including the streaming monitor tables when the source
    is a warehouse. The default query aggregates repairs by station type and resolution.
    """
    plant = Plant(spark, source, settings)
    views.register_catalog(plant)
    for monitor in MONITORS.values():
        if table := plant.stored_table(monitor.name, *monitor.key):
            table.read().createOrReplaceTempView(monitor.name)
    return spark.sql(sql)
