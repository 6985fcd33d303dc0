"""Margins against list price, and variance analysis of actual versus planned costs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import or_zero
from taktline.functions.exact import (
    divide_and_round,
    scaled,
    to_scaled_factor,
    from_scaled,
    to_wide_decimal,
)
from taktline.functions.frames import union_all
from taktline.functions.joins import lookup
from taktline.operators.materials import TRIM_KEY, inflation_adjusted_cents
from taktline.operators.units import (
    EXACT_LABOR_COLUMN,
    LABOR_UNITS_PER_CENT,
    get_finished_cars,
)
from taktline.sources import normalized
from taktline.sources.folders import materialize
from taktline.sources.plant import Plant
from taktline.sources.schema import OPERATIONS, STANDARD_CYCLE_TIME, USAGE, TableSpec

VARIANT_KEY = ("model_id", "trim_id", "color_id", "upholstery_id")
MODEL_MONTH_KEY = ("model_name", "year", "month")

# Maps each option table to its list price component and its descriptive columns (name -> alias).
_PRICED_OPTIONS = {
    normalized.MODELS: ("base_price", {"model_name": "model_name"}),
    normalized.TRIM_LEVELS: ("price_premium", {"trim_name": "trim_name"}),
    normalized.COLORS: ("price_premium", {"color_name": "color_name"}),
    normalized.UPHOLSTERY: (
        "price_premium",
        {"material": "upholstery_material", "color": "upholstery_color"},
    ),
}


def option_margins(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Compute each built variant's margin of list price over stored cost from normalized tables."""
    units_df = read_table(normalized.UNITS).select(*VARIANT_KEY, "total_cost")
    attribute_names = []
    for spec, (price_column, aliases) in _PRICED_OPTIONS.items():
        attributes = [F.col(name).alias(alias) for name, alias in aliases.items()]
        option_df = read_table(spec).select(
            spec.key, scaled(price_column).alias(f"{spec.key}_cents"), *attributes
        )
        units_df = units_df.join(option_df, spec.key)
        attribute_names = [*attribute_names, *aliases.values()]
    list_cents = sum(F.col(f"{key}_cents") for key in VARIANT_KEY)
    revenue = F.sum(to_wide_decimal(list_cents))
    cost = F.sum(to_wide_decimal(scaled("total_cost")))
    return units_df.groupBy(*VARIANT_KEY, *attribute_names).agg(
        from_scaled(F.max(list_cents)).alias("list_price"),
        F.count("*").alias("n_units"),
        from_scaled(cost).alias("total_cost"),
        F.count_if(scaled("total_cost") > list_cents).alias("n_loss_units"),
        from_scaled(revenue - cost).alias("total_margin"),
        F.try_divide(100 * (revenue - cost).cast("double"), revenue).alias(
            "margin_pct"
        ),
    )


def cost_variances(plant: Plant, finalized_df: DataFrame) -> DataFrame:
    """Break down finished units' costs into plan and variances per model and start month.

    Material cost is the planned BOM cost plus price and quantity variances. Labor cost is the
    standard cost plus a time variance. The four sources are combined and aggregated together.
    """
    start_date = F.col("production_start_date")
    units_df = materialize(
        get_finished_cars(plant, finalized_df, *TRIM_KEY).select(
            "unit_id",
            *TRIM_KEY,
            "model_name",
            F.col("start_year").alias("year"),
            F.col("start_month").alias("month"),
            start_date,
            scaled("total_material_cost").alias("material"),
            F.col(EXACT_LABOR_COLUMN).alias("labor"),
            scaled("total_rework_cost").alias("rework"),
        )
    )
    parts_df = plant.parts.select("part_id", "unit_cost")
    planned_price = to_wide_decimal(inflation_adjusted_cents(start_date, plant))
    planned_material_df = (
        units_df.groupBy(*MODEL_MONTH_KEY, *TRIM_KEY, start_date)
        .count()
        .join(plant.bom, TRIM_KEY)
        .join(parts_df, "part_id")
        .withColumn("quantity", F.col("quantity_required") * F.col("count"))
        .select(*MODEL_MONTH_KEY, (planned_price * F.col("quantity")).alias("planned"))
    )
    usage_df = lookup(
        plant.distinct(USAGE, "unit_id", "part_id", "quantity_used", "total_cost"),
        units_df.select("unit_id", *MODEL_MONTH_KEY, start_date),
        ["unit_id"],
        row_id="usage_id",
        sample_from=plant.raw(USAGE),
        how="inner",
    )
    price_variance_df = usage_df.join(parts_df, "part_id").select(
        *MODEL_MONTH_KEY,
        (scaled("total_cost") - planned_price * F.col("quantity_used")).alias(
            "overpaid"
        ),
    )
    burden_factor = to_scaled_factor(plant.settings.costing.labor_burden)
    standard_labor_df = (
        plant.distinct(OPERATIONS, "unit_id", "worker_id", STANDARD_CYCLE_TIME)
        .join(plant.workers, "worker_id")
        .groupBy("unit_id")
        .agg(
            (
                F.sum(
                    to_wide_decimal(scaled(STANDARD_CYCLE_TIME) * scaled("hourly_wage"))
                )
                * burden_factor
            ).alias("standard")
        )
    )

    def sum_or_zero(name: str) -> Column:
        return or_zero(F.sum(name))

    def to_labor_cost(exact_labor: Column) -> Column:
        return from_scaled(divide_and_round(exact_labor, LABOR_UNITS_PER_CENT))

    combined_df = union_all(
        [
            units_df.join(standard_labor_df, "unit_id", "left"),
            planned_material_df,
            price_variance_df,
        ]
    )
    return combined_df.groupBy(*MODEL_MONTH_KEY).agg(
        F.count("material").alias("n_units"),
        from_scaled(sum_or_zero("planned")).alias("planned_material_cost"),
        from_scaled(sum_or_zero("overpaid")).alias("price_variance"),
        from_scaled(
            sum_or_zero("material") - sum_or_zero("planned") - sum_or_zero("overpaid")
        ).alias("quantity_variance"),
        to_labor_cost(sum_or_zero("standard")).alias("standard_labor_cost"),
        to_labor_cost(sum_or_zero("labor") - sum_or_zero("standard")).alias(
            "time_variance"
        ),
        from_scaled(sum_or_zero("rework")).alias("rework_cost"),
    )
