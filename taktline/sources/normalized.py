"""Normalized plant schema with separate tables for models, trims, colors, upholstery and shifts.

In this layout, facts reference options by id and have no arrival timestamp, units include their
booked totals, and the date dimension may have gaps. :func:`denormalize` converts each table to the
flat layout in :mod:`taktline.sources.schema`, so all queries and jobs run on it unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.dates import to_calendar_date
from taktline.settings import CalendarSettings
from taktline.sources import schema as flat
from taktline.sources.schema import ForeignKey, TableSpec

DATES = replace(flat.DATES, further_keys=(("full_date",),))
MODELS = TableSpec(
    "dim_car_model",
    """model_id bigint, model_name string, segment string, engine_type string,
    transmission_type string, drivetrain string, base_price double, standard_labor_hours double,
    standard_cycle_time_minutes double""",
    further_keys=(("model_name",),),
)
TRIM_LEVELS = TableSpec(
    "dim_trim_level",
    "trim_id bigint, model_id bigint, trim_name string, price_premium double",
    further_keys=(("model_id", "trim_name"),),
)
COLORS = TableSpec(
    "dim_color",
    "color_id bigint, color_name string, color_type string, price_premium double",
    further_keys=(("color_name",),),
)
UPHOLSTERY = TableSpec(
    "dim_upholstery",
    "upholstery_id bigint, material string, color string, price_premium double",
)
SHIFTS = TableSpec(
    "dim_shift",
    "shift_id bigint, shift_name string, start_time string, end_time string",
    further_keys=(("shift_name",),),
    free_text=("shift_name",),
)
STATIONS = replace(
    flat.STATIONS, ddl=f"{flat.STATIONS.ddl}, max_capacity_per_shift int"
)
ORDERS = replace(
    flat.ORDERS,
    ddl="""order_id bigint, model_id bigint, trim_id bigint, color_id bigint, upholstery_id bigint,
    order_date_id int, planned_quantity int, priority_level string""",
)
UNITS = replace(
    flat.UNITS,
    ddl=f"""unit_id string, order_id bigint, model_id bigint, trim_id bigint, color_id bigint,
    upholstery_id bigint, production_start_date_id int, production_end_date_id int, shift_id bigint,
    {", ".join(f"{name} double" for name in flat.MEASURES)}, final_qc_status string""",
    may_be_zero=flat.MEASURES,
)
OPERATIONS = replace(
    flat.OPERATIONS,
    ddl="""operation_id bigint, unit_id string, station_id bigint, worker_id bigint,
    shift_id bigint, date_id int, actual_cycle_time_minutes double,
    standard_cycle_time_minutes double, downtime_minutes double, downtime_reason string""",
)
DEFECTS = replace(
    flat.DEFECTS, ddl=flat.DEFECTS.ddl.removesuffix(", received_at timestamp_ntz")
)

MASTER_TABLES = (
    DATES,
    MODELS,
    TRIM_LEVELS,
    COLORS,
    UPHOLSTERY,
    SHIFTS,
    flat.SUPPLIERS,
    flat.PARTS,
    STATIONS,
    flat.WORKERS,
    flat.BOM,
)
TABLES = (*MASTER_TABLES, ORDERS, UNITS, OPERATIONS, DEFECTS, flat.USAGE)

# The plant's CSV files may also be supplied as rows of these two tables.
MASTER_FILES = TableSpec(
    "normalized_master_file", "file_id bigint, table_name string, csv_text string"
)
FACT_FILES = replace(MASTER_FILES, name="normalized_fact_file")

# Maps each option table's columns to their names in the flat fact tables.
_FLAT_COLUMN_NAMES = {
    COLORS: {"color_name": "color_name", "color_type": "color_type"},
    UPHOLSTERY: {"material": "upholstery_material", "color": "upholstery_color"},
    SHIFTS: {"shift_name": "shift_name"},
}


def get_foreign_keys(table: TableSpec) -> list[ForeignKey]:
    """Infer foreign keys from column names ending in a primary key name, e.g. ``order_date_id``."""
    return [
        ForeignKey(name, parent, parent.key)
        for name in table.columns[1:]
        for parent in TABLES
        if name.endswith(parent.key)
    ]


def denormalize(
    table: TableSpec,
    read_table: Callable[[TableSpec], DataFrame],
    calendar: CalendarSettings,
) -> DataFrame:
    """Read the normalized source of a flat table and add the missing columns.

    Unmatched keys and keys with conflicting dimension rows yield nulls, so the joins never fan out
    fact rows. ``received_at`` is derived from each row's event date.
    """

    def build_lookup(spec: TableSpec, aliases: dict[str, str]) -> DataFrame:
        grouped = (
            read_table(spec).select(spec.key, *aliases).distinct().groupBy(spec.key)
        )
        is_unique = F.count("*") == 1
        return grouped.agg(
            *(
                F.when(is_unique, F.max(name)).alias(alias)
                for name, alias in aliases.items()
            )
        )

    if table == flat.TRIMS:
        models = build_lookup(MODELS, {name: name for name in MODELS.columns[1:]})
        return read_table(TRIM_LEVELS).join(models, "model_id", "left")
    df = read_table(next(spec for spec in TABLES if spec.name == table.name))
    for spec, aliases in _FLAT_COLUMN_NAMES.items():
        if spec.key in df.columns:
            df = df.join(build_lookup(spec, aliases), spec.key, "left")
    if "received_at" in table.columns:
        event_date = to_calendar_date(flat.PARTITION_DATE_COLUMNS[table.name], calendar)
        df = df.withColumn("received_at", event_date.cast("timestamp_ntz"))
    return df
