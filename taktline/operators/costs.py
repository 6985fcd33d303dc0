"""Cost metrics for finished cars: breakdowns by model, month and component, and distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.dates import MONTH
from taktline.functions.exact import (
    exact_mean,
    exact_sum,
    rounded_mean,
    divide_and_round,
    rounded_ratio,
    rounded_weighted_mean,
    scaled,
    from_scaled,
    to_wide_decimal,
)
from taktline.functions.frames import create_local_dataframe
from taktline.functions.ordering import values_at_positions
from taktline.operators.units import EXACT_LABOR_COLUMN, LABOR_UNITS_PER_CENT
from taktline.settings import ProductSettings
from taktline.sources.folders import materialize

_TRIM_COLUMNS = ("model_name", "segment", "trim_name")


def cost_breakdown(cars: DataFrame) -> DataFrame:
    """Aggregate car counts and mean costs by model, trim, color and start month."""
    month_columns = [F.col(f"start_{name}").alias(name) for name in MONTH]
    return cars.groupBy(*_TRIM_COLUMNS, "color_name", *month_columns).agg(
        *_per_car_cost_aggregates(), exact_sum("total_cost").alias("sum_total_cost")
    )


def weighted_mean_costs_by_trim(cars: DataFrame) -> DataFrame:
    """Aggregate car counts and mean costs by model and trim, weighting each car equally."""
    return cars.groupBy(*_TRIM_COLUMNS).agg(*_per_car_cost_aggregates())


def mean_costs_by_trim(breakdown: DataFrame) -> DataFrame:
    """Return the unweighted means of the :func:`cost_breakdown` groups per model and trim.

    ``n_units`` counts groups (combinations of color and month), each weighted equally.
    Use :func:`weighted_mean_costs_by_trim` for per-car metrics.
    """
    cost_columns = (
        "avg_material_cost",
        "avg_labor_cost",
        "avg_rework_cost",
        "avg_total_cost",
    )
    return breakdown.groupBy(*_TRIM_COLUMNS).agg(
        F.count("*").alias("n_units"),
        *[rounded_mean(name).alias(name) for name in cost_columns],
    )


def monthly_trend(breakdown: DataFrame) -> DataFrame:
    """Roll up :func:`cost_breakdown` to monthly car counts, mean costs per car and total spend."""
    cost_columns = ("avg_material_cost", "avg_labor_cost", "avg_total_cost")
    return breakdown.groupBy(*MONTH).agg(
        F.sum("n_units").alias("n_units"),
        *[rounded_weighted_mean(name, "n_units").alias(name) for name in cost_columns],
        exact_sum("sum_total_cost").alias("total_spend"),
    )


def pivot_costs_by_trim(cars: DataFrame, product: ProductSettings) -> DataFrame:
    """Pivot the mean cost per car into one row per model and one column per trim level."""
    cost = F.col("total_cost")
    trim = F.col("trim_name")
    return cars.groupBy("model_name").agg(
        *[
            exact_mean(F.when(trim == level, cost)).alias(f"{level.lower()}_cost")
            for level in product.trim_premiums
        ],
        exact_mean(cost).alias("all_trims_cost"),
        F.count("*").alias("n_units"),
    )


def cost_component_shares(finalized: DataFrame) -> DataFrame:
    """Return the total cost of final cars and its material, labor and rework shares as one row."""
    totals_in_cents = finalized.filter("is_final").agg(
        F.sum(scaled("total_material_cost")).alias("material"),
        divide_and_round(F.sum(EXACT_LABOR_COLUMN), LABOR_UNITS_PER_CENT).alias(
            "labor"
        ),
        F.sum(scaled("total_rework_cost")).alias("rework"),
        F.sum(scaled("total_cost")).alias("total"),
    )
    components = ("material", "labor", "rework")
    return totals_in_cents.select(
        *[from_scaled(name).alias(f"total_{name}_cost") for name in components],
        from_scaled("total").alias("total_cost"),
        *[
            rounded_ratio(
                to_wide_decimal(name) * 100, "total", 2, half_even=True
            ).alias(f"pct_{name}_cost")
            for name in components
        ],
    )


def cost_distribution(finalized: DataFrame) -> DataFrame:
    """Summarize cost per car in one row: count, mean, sample stddev, min, max and exact quartiles.

    Spark's exact percentile collects all values in one task, so histograms are used instead to
    find the values on either side of each quartile.
    """
    costs = materialize(finalized.select("total_cost").dropna())
    cents = scaled("total_cost")
    n_units, mean, stddev, min_cents, max_cents = costs.agg(
        F.count("*"),
        exact_mean("total_cost"),
        F.stddev("total_cost"),
        F.min(cents),
        F.max(cents),
    ).first()

    five_number_summary = [None] * 5
    if n_units:
        # Linearly interpolate each quartile between adjacent positions; weights are in quarters.
        ranks = [divmod(quartile * (n_units - 1), 4) for quartile in (1, 2, 3)]
        bounds = [(lower, lower + (weight > 0), weight) for lower, weight in ranks]
        positions = {
            position for lower, upper, _ in bounds for position in (lower, upper)
        }
        values = values_at_positions(costs, cents, positions, min_cents, max_cents)
        quartiles = [
            (values[lower] * (4 - weight) + values[upper] * weight) / 400
            for lower, upper, weight in bounds
        ]
        five_number_summary = [min_cents / 100, *quartiles, max_cents / 100]
    return create_local_dataframe(
        finalized.sparkSession,
        [(n_units, mean, stddev, *five_number_summary)],
        "n_units long, mean_cost double, std_cost double, "
        "min_cost double, p25_cost double, p50_cost double, p75_cost double, max_cost double",
    )


def _per_car_cost_aggregates() -> list[Column]:
    labor_cents = divide_and_round(
        F.sum(EXACT_LABOR_COLUMN), to_wide_decimal(F.count("*")) * LABOR_UNITS_PER_CENT
    )
    return [
        F.count("*").alias("n_units"),
        rounded_mean("total_material_cost").alias("avg_material_cost"),
        from_scaled(labor_cents).alias("avg_labor_cost"),
        rounded_mean("total_rework_cost").alias("avg_rework_cost"),
        rounded_mean("total_cost").alias("avg_total_cost"),
    ]
