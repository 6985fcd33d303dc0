"""Production planning: derived dimensions, bills of materials, orders, units and routing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.columns import or_zero
from taktline.functions.exact import exact_sum
from taktline.functions.parallel import run_concurrently
from taktline.operators import dimensions, materials, orders, routing
from taktline.operators.finalized import finalized_units
from taktline.settings import DEFAULTS, Settings
from taktline.sources.plant import Plant
from taktline.sources.schema import DATES, MEASURES
from taktline.sources.workspace import Report, Workspace


def dimension_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the calendar, trim price and station capacity dimensions; return the calendar."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    tables = {
        DATES.name: dimensions.calendar_days(plant),
        "dim_trim_price": dimensions.trim_prices(plant),
        "dim_station_capacity": dimensions.station_capacities(plant),
    }
    write_tasks = [
        partial(workspace.table(name).replace, df) for name, df in tables.items()
    ]
    return run_concurrently(spark, write_tasks)[0]


def trim_price_ladder(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the price of each trim level from its model's base price."""
    return dimensions.trim_prices(Plant(spark, source, settings))


def station_capacity(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each station's cycle time with takt time and derive its capacity per shift."""
    return dimensions.station_capacities(Plant(spark, source, settings))


def bom_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate each trim's bill of materials: core model parts plus cumulative trim extras."""
    bom = materials.generate_bom(Plant(spark, source, settings))
    return Workspace(spark, output).table("planned_bom").replace(bom)


def station_part_lookup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select each trim's most expensive part in each category installed at a station."""
    return materials.select_representative_parts(Plant(spark, source, settings))


def demand_plan(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive daily production targets from ordered units, adjusted for seasonality and weekends."""
    return orders.daily_targets(Plant(spark, source, settings))


def model_mix_ramp(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan the daily model mix during the electric vehicle ramp-up, alongside ordered units."""
    return orders.model_mix(Plant(spark, source, settings))


def production_order_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the daily production targets into numbered orders of at most one lot each."""
    workspace = Workspace(spark, output)
    lots = orders.split_into_lots(
        demand_plan(spark, source, settings), settings.planning.lot_size
    )
    written_df = workspace.table("planned_order").replace(lots)
    total = written_df.agg(or_zero(F.sum("planned_quantity")).alias("planned_units"))
    workspace.save_reports(Report("planned_units", total))
    return written_df


def order_unit_explosion(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Explode orders into one row per planned unit, each with a serial number and a shift.

    The output table also has cost and quality columns, which are null until the units are built.
    """
    units = orders.release_units(Plant(spark, source, settings))
    null_columns = {name: F.lit(None).cast("double") for name in MEASURES}
    null_columns["final_qc_status"] = F.lit(None).cast("string")
    written_df = (
        Workspace(spark, output)
        .table("planned_unit")
        .replace(units.withColumns(null_columns))
    )
    return written_df.drop(*null_columns)


def routing_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan one staffed operation per unit and station, and report unstaffed stations."""
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    unstaffed = routing.find_unstaffed_stations(plant)
    workspace.save_reports(Report("unstaffed_stations", unstaffed, ["station_id"]))
    return workspace.table("planned_operation").replace(
        routing.build_planned_operations(plant)
    )


def material_usage_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Explode each unit's bill of materials, with costs inflation-adjusted to its start date."""
    workspace = Workspace(spark, output)
    usage = materials.planned_usage(Plant(spark, source, settings))
    written_df = workspace.table("planned_usage").replace(usage)
    spend = written_df.agg(or_zero(exact_sum("total_cost")).alias("material_spend"))
    workspace.save_reports(Report("planned_material_spend", spend))
    return written_df


def material_requirements_plan(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a weekly purchasing plan from orders: parts, suppliers, deadlines and spend.

    All orders are included regardless of build status, and inventory is not deducted.
    """
    plan = materials.weekly_requirements(Plant(spark, source, settings))
    return Workspace(spark, output).table("planned_purchase").replace(plan)


def material_reconciliation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List mismatches between each unit's recorded material usage and its bill of materials."""
    return materials.reconcile_usage(Plant(spark, source, settings))


def order_fulfilment(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize finished units per order: quantity, quality, cost and lead time."""
    plant = Plant(spark, source, settings)
    return orders.fulfilment(plant, finalized_units(plant))
