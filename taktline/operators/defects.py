"""Defect metrics by part, month and station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.dates import MONTH, to_calendar_date, date_attributes
from taktline.functions.exact import exact_sum, rounded_ratio
from taktline.functions.frames import global_window
from taktline.operators.context import label_operations
from taktline.operators.scope import filter_to_scope
from taktline.operators.tallies import roll_up
from taktline.sources.plant import Plant
from taktline.sources.schema import ALLOWED_VALUES

_PART_COLUMNS = ("part_name", "part_category")


def pareto_order() -> list[Column | str]:
    """Return the Pareto sort keys: defect count descending, then part name and category."""
    return [F.desc("n_defects"), *_PART_COLUMNS]


def enrich_defects(plant: Plant) -> DataFrame:
    """Add part and supplier attributes to defects that have a known station and calendar day."""
    suppliers = plant.suppliers.withColumnRenamed("supplier_id", "primary_supplier_id")
    return (
        filter_to_scope(plant.defects, plant, "detected_date_id")
        .join(plant.parts, "part_id", "left")
        .join(suppliers, "primary_supplier_id", "left")
        .select(
            "defect_id",
            "detected_date_id",
            F.col("full_date").alias("detected_date"),
            *MONTH,
            *_PART_COLUMNS,
            "supplier_name",
            "reliability_score",
            "station_name",
            "station_type",
            "defect_type",
            "severity",
            "resolution",
            "rework_cost",
            "rework_time_minutes",
        )
    )


def top_parts(plant: Plant, count: int = 5) -> DataFrame:
    """Return the known parts with the most defects, without filtering by station or date."""
    by_part = (
        plant.defects.join(plant.parts, "part_id")
        .groupBy(*_PART_COLUMNS)
        .agg(*_count_and_cost_aggregates())
    )
    return by_part.orderBy(*pareto_order()).limit(count)


def pareto(defects: DataFrame) -> DataFrame:
    """Aggregate :func:`enrich_defects` by part, with cumulative count and share in Pareto order.

    Defects without a part are excluded, and the part that crosses 80% is not flagged.
    """
    pareto_window = global_window(*pareto_order())
    cumulative_window = pareto_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = pareto_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_pct = rounded_ratio(
        100 * F.col("cum_defects"), "all_defects", 1, half_even=True
    )
    return (
        defects.dropna(subset="part_name")
        .groupBy(*_PART_COLUMNS)
        .agg(*_count_and_cost_aggregates())
        .withColumn("cum_defects", F.sum("n_defects").over(cumulative_window))
        .withColumn("all_defects", F.sum("n_defects").over(total_window))
        .withColumn("cum_pct", cumulative_pct)
        .withColumn("is_top_80pct_contributor", F.col("cum_pct") <= 80)
        .drop("all_defects")
    )


def pareto_summary(parts: DataFrame) -> DataFrame:
    """Return a single row with the flagged and total part counts from :func:`pareto`."""
    return parts.agg(
        F.count_if("is_top_80pct_contributor").alias("n_flagged_parts"),
        F.count("*").alias("n_parts"),
    )


def monthly_trend(plant: Plant, operation_counts: DataFrame) -> DataFrame:
    """Return defect count, rework cost and rate per 100 operations for each month with defects."""
    month_columns = date_attributes(
        to_calendar_date("date_id", plant.settings.calendar), "year", "month"
    )
    daily_counts = roll_up(
        operation_counts.select("date_id", "n_operations"), "date_id"
    )
    monthly_counts = roll_up(daily_counts.withColumns(month_columns), *month_columns)
    defect_rate = rounded_ratio(
        100 * F.col("n_defects"), "n_operations", 3, half_even=True
    )
    return (
        filter_to_scope(plant.defects, plant, "detected_date_id")
        .groupBy(*MONTH)
        .agg(*_count_and_cost_aggregates())
        .join(monthly_counts, ["year", "month"], "left")
        .withColumn("defect_rate_pct", defect_rate)
    )


def severity_trend(plant: Plant) -> DataFrame:
    """Count defects by month and severity, mapping null and invalid severities to ``unknown``."""
    raw_severity = F.col("severity")
    severity = F.when(
        raw_severity.isin(*ALLOWED_VALUES["severity"]), raw_severity
    ).otherwise("unknown")
    monthly_total = F.sum("n_defects").over(Window.partitionBy("year", "month"))
    return (
        filter_to_scope(plant.defects, plant, "detected_date_id")
        .groupBy("year", "month", severity.alias("severity"))
        .agg(F.count("*").alias("n_defects"))
        .withColumn("pct_of_month", 100 * F.col("n_defects") / monthly_total)
    )


def rolled_yield(plant: Plant) -> DataFrame:
    """Compute each station's monthly defect-free rate and its cumulative product along the line."""
    daily_counts = (
        label_operations(plant)
        .groupBy("station_id", "date_id")
        .agg(
            F.count("*").alias("n_operations"),
            F.sum("defect_occurred").alias("n_defective"),
        )
    )
    cumulative_window = Window.partitionBy("year", "month").orderBy(
        "station_sequence_order", "station_id"
    )
    return (
        filter_to_scope(daily_counts, plant)
        .groupBy("year", "month", "station_id", "station_sequence_order")
        .agg(*[F.sum(name).alias(name) for name in ("n_operations", "n_defective")])
        .withColumn("station_yield", 1 - F.col("n_defective") / F.col("n_operations"))
        .withColumn("rolled_yield", F.product("station_yield").over(cumulative_window))
    )


def _count_and_cost_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_defects"),
        exact_sum("rework_cost").alias("total_rework_cost"),
    ]
