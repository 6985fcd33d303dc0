"""The plant's tables: columns, keys and the rules that their values must meet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


@dataclass(frozen=True)
class TableSpec:
    """A table's declaration. Its first column is the primary key."""

    name: str
    ddl: str
    # Feeds send some rows again, so a fact table may hold several identical rows with one key.
    is_fact: bool = False
    further_keys: tuple[tuple[str, ...], ...] = ()
    # Columns whose rules in this table differ from those that go with their names.
    free_text: tuple[str, ...] = ()
    may_be_zero: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        pairs = (column.split() for column in self.ddl.split(","))
        return StructType([StructField(name, _TYPES[kind]) for name, kind in pairs])

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def data_columns(self) -> list[str]:
        """The columns that the sender fills in, without the time of arrival."""
        return [name for name in self.columns if name != "received_at"]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return ((self.key,), *self.further_keys)


TRIMS = TableSpec(
    "dim_model_trim",
    """trim_id bigint, trim_name string, model_id bigint, model_name string, segment string,
    engine_type string, transmission_type string, drivetrain string, base_price double,
    standard_labor_hours double, standard_cycle_time_minutes double""",
    further_keys=(("model_id", "trim_name"),),
)
SUPPLIERS = TableSpec(
    "dim_supplier",
    """supplier_id bigint, supplier_name string, country string, reliability_score double,
    avg_lead_time_days int, contract_start_date date""",
    further_keys=(("supplier_name",),),
)
PARTS = TableSpec(
    "dim_part",
    """part_id bigint, part_name string, part_category string, primary_supplier_id bigint,
    unit_cost double, complexity_score int""",
)
STATIONS = TableSpec(
    "dim_workstation",
    """station_id bigint, station_name string, station_sequence_order int, station_type string,
    standard_cycle_time_minutes double""",
    further_keys=(("station_name",), ("station_sequence_order",)),
)
WORKERS = TableSpec(
    "dim_worker",
    """worker_id bigint, worker_name string, skill_level string, hire_date date,
    default_station_id bigint, hourly_wage double""",
)
BOM = TableSpec(
    "bridge_model_trim_bom",
    "bom_id bigint, model_id bigint, trim_id bigint, part_id bigint, quantity_required int",
    further_keys=(("trim_id", "part_id"),),
)
ORDERS = TableSpec(
    "fact_production_order",
    """order_id bigint, model_id bigint, trim_id bigint, color_name string, color_type string,
    upholstery_material string, upholstery_color string, order_date_id int, planned_quantity int,
    priority_level string""",
    is_fact=True,
)
UNITS = TableSpec(
    "fact_production_unit",
    """unit_id string, order_id bigint, model_id bigint, trim_id bigint, color_name string,
    color_type string, upholstery_material string, upholstery_color string,
    production_start_date_id int, shift_name string""",
    is_fact=True,
)
OPERATIONS = TableSpec(
    "fact_station_operation",
    """operation_id bigint, unit_id string, station_id bigint, worker_id bigint, shift_name string,
    date_id int, actual_cycle_time_minutes double, standard_cycle_time_minutes double,
    downtime_minutes double, downtime_reason string, received_at timestamp_ntz""",
    is_fact=True,
)
DEFECTS = TableSpec(
    "fact_defect",
    """defect_id bigint, operation_id bigint, unit_id string, part_id bigint, station_id bigint,
    defect_type string, severity string, detected_date_id int, resolution string,
    rework_cost double, rework_time_minutes double, received_at timestamp_ntz""",
    is_fact=True,
)
USAGE = TableSpec(
    "fact_material_usage",
    """usage_id bigint, unit_id string, part_id bigint, supplier_id bigint, quantity_used int,
    unit_cost_at_time double, total_cost double""",
    is_fact=True,
)
DELIVERED_FILES = TableSpec(
    "raw_csv_file",
    "file_id bigint, table_name string, delivered_at timestamp_ntz, csv_text string",
)
# The calendar is derived from the settings and is no input.
DATES = TableSpec(
    "dim_date",
    """date_id int, full_date date, year int, quarter int, month int, month_name string, week int,
    day_of_week string, is_weekend int""",
)

# Every table comes after the tables that it points to.
PLANT_TABLES = (
    TRIMS,
    SUPPLIERS,
    PARTS,
    STATIONS,
    WORKERS,
    BOM,
    ORDERS,
    UNITS,
    OPERATIONS,
    DEFECTS,
    USAGE,
)

ACTUAL = "actual_cycle_time_minutes"
STANDARD = "standard_cycle_time_minutes"
DOWNTIME = "downtime_minutes"
# The totals of a finalized car.
MEASURES = (
    "total_actual_labor_hours",
    "total_actual_cycle_time_minutes",
    "total_material_cost",
    "total_labor_cost",
    "total_rework_cost",
    "total_cost",
)
# The warehouse keeps these facts in one partition for each month of this date id.
PARTITION_DATES = {OPERATIONS.name: "date_id", DEFECTS.name: "detected_date_id"}

# Only these columns may be null. The rules below hold in every table that has the column.
NULLABLE = {(OPERATIONS.name, "downtime_reason"), (DEFECTS.name, "part_id")}
POSITIVE = {
    "base_price",
    "standard_labor_hours",
    STANDARD,
    "avg_lead_time_days",
    "unit_cost",
    "hourly_wage",
    "quantity_required",
    "planned_quantity",
    "quantity_used",
    "unit_cost_at_time",
    "total_cost",
    "max_capacity_per_shift",
}
NON_NEGATIVE = {ACTUAL, DOWNTIME, "rework_cost", "rework_time_minutes", "price_premium"}
RANGES = {
    "reliability_score": (0, 100),
    "complexity_score": (1, 10),
    "quarter": (1, 4),
    "month": (1, 12),
    "is_weekend": (0, 1),
}
ALLOWED = {
    "skill_level": ("Junior", "Mid", "Senior"),
    "shift_name": ("Morning", "Evening", "Night"),
    "color_type": ("Solid", "Metallic", "Pearl"),
    "priority_level": ("Low", "Medium", "High"),
    "downtime_reason": ("Machine Failure", "Material Shortage", "Changeover"),
    "defect_type": ("dimensional", "cosmetic", "assembly", "electrical", "functional"),
    "severity": ("minor", "major", "critical"),
    "resolution": ("rework", "scrap", "accepted_with_deviation"),
    "final_qc_status": ("Pass", "Rework", "Fail"),
}
# The value of a column that a CSV file leaves out altogether; null for any other column.
COLUMN_DEFAULTS = {DOWNTIME: 0.0}
# Numbers that a CSV file may also spell as True and False.
FLAGS = {"is_weekend"}

_PARENTS = {
    "model_id": (TRIMS, "model_id"),
    "trim_id": (TRIMS, "trim_id"),
    "supplier_id": (SUPPLIERS, "supplier_id"),
    "primary_supplier_id": (SUPPLIERS, "supplier_id"),
    "part_id": (PARTS, "part_id"),
    "station_id": (STATIONS, "station_id"),
    "default_station_id": (STATIONS, "station_id"),
    "worker_id": (WORKERS, "worker_id"),
    "order_id": (ORDERS, "order_id"),
    "unit_id": (UNITS, "unit_id"),
    "operation_id": (OPERATIONS, "operation_id"),
    "date_id": (DATES, "date_id"),
    "order_date_id": (DATES, "date_id"),
    "production_start_date_id": (DATES, "date_id"),
    "detected_date_id": (DATES, "date_id"),
}


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must occur in a column of another table."""

    column: str
    parent: TableSpec
    parent_column: str


def foreign_keys(table: TableSpec) -> list[ForeignKey]:
    """The foreign keys of a table, in column order."""
    keys = [
        ForeignKey(name, *_PARENTS[name]) for name in table.columns if name in _PARENTS
    ]
    return [key for key in keys if key.parent != table]
