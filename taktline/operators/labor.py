"""Actual vs. standard cycle time metrics by station and day, station, skill and operation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import is_true, map_values
from taktline.functions.dates import MONTH
from taktline.functions.exact import (
    FACTOR_SCALE,
    exact_sum,
    divide_and_round,
    rounded_ratio,
    rounded_weighted_mean,
    scaled,
    to_scaled_factor,
    from_scaled,
    to_wide_decimal,
)
from taktline.functions.frames import global_window
from taktline.operators.scope import STATION_COLUMNS, filter_to_scope
from taktline.operators.tallies import STATION_DAY_KEYS, roll_up
from taktline.sources.plant import Plant
from taktline.sources.schema import ACTUAL_CYCLE_TIME, STANDARD_CYCLE_TIME

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def aggregate_station_days(plant: Plant, aggregates: DataFrame) -> DataFrame:
    """Aggregate operation counts, mean cycle times and downtime by station and day."""
    return filter_to_scope(roll_up(aggregates, *STATION_DAY_KEYS), plant).select(
        *STATION_COLUMNS,
        "station_sequence_order",
        "full_date",
        *MONTH,
        "is_weekend",
        "n_operations",
        *_cycle_time_means(),
        rounded_ratio("downtime", 100, 1).alias("total_downtime_minutes"),
        "n_downtime_events",
    )


def station_summary(station_days: DataFrame) -> DataFrame:
    """Summarize the output of :func:`aggregate_station_days` by station and flag bottlenecks."""
    mean_columns = ("avg_actual_cycle_time", "avg_standard_cycle_time")
    actual, standard = (scaled(name) for name in mean_columns)
    variance_pct = rounded_ratio((actual - standard) * 100, standard, 1, half_even=True)
    return (
        station_days.groupBy(*STATION_COLUMNS, "station_sequence_order")
        .agg(
            F.count("*").alias("n_days_observed"),
            F.sum("n_operations").alias("total_operations"),
            *[
                rounded_weighted_mean(name, "n_operations").alias(name)
                for name in mean_columns
            ],
            exact_sum("total_downtime_minutes").alias("total_downtime_minutes"),
            F.sum("n_downtime_events").alias("total_downtime_events"),
        )
        .withColumn("variance_minutes", from_scaled(actual - standard))
        .withColumn("variance_pct", variance_pct)
        .transform(_flag_bottlenecks)
    )


def slowest_stations(summary: DataFrame, count: int = 5) -> DataFrame:
    """Return the stations with the highest ``variance_pct``, regardless of the bottleneck flag."""
    return (
        summary.orderBy(F.desc("variance_pct"), "station_name", "station_id")
        .limit(count)
        .select(
            "station_name",
            "avg_actual_cycle_time",
            "avg_standard_cycle_time",
            "variance_pct",
            "total_downtime_events",
        )
    )


def skill_summary(plant: Plant, aggregates: DataFrame) -> DataFrame:
    """Compare actual and standard cycle times by skill level and station type.

    Unknown workers and stations are excluded. ``aggregates`` must include ``skill_level``.
    """
    keys = ("skill_level", "station_type")
    station_types = plant.stations.select("station_id", "station_type")
    matched = aggregates.filter("is_known_worker").join(station_types, "station_id")
    return roll_up(matched, *keys).select(*keys, "n_operations", *_cycle_time_means())


def expected_cycle_times(plant: Plant) -> DataFrame:
    """Compute each operation's skill-adjusted standard time and gap (actual minus expected)."""
    line = plant.settings.line
    min_factor, max_factor = line.cycle_factor_limits
    factors = {
        skill: to_scaled_factor(min(max(factor, min_factor), max_factor))
        for skill, factor in line.cycle_factors.items()
    }
    adjusted = scaled(STANDARD_CYCLE_TIME) * map_values("skill_level", factors)
    return (
        plant.operations.join(
            plant.workers.select("worker_id", "skill_level"), "worker_id", "left"
        )
        .withColumn(
            "expected", divide_and_round(adjusted, FACTOR_SCALE, half_even=True)
        )
        .select(
            "operation_id",
            "skill_level",
            from_scaled("expected").alias("expected_minutes"),
            from_scaled(scaled(ACTUAL_CYCLE_TIME) - F.col("expected")).alias(
                "gap_minutes"
            ),
        )
    )


def cycle_time_quantiles(plant: Plant) -> DataFrame:
    """Estimate p50, p90 and p99 cycle times by station and month using mergeable sketches."""
    probabilities = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
    quantiles = F.percentile_approx(
        ACTUAL_CYCLE_TIME, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_to_scope(plant.operations.dropna(subset=ACTUAL_CYCLE_TIME), plant)
        .groupBy("station_id", "year", "month")
        .agg(
            F.count("*").alias("n_operations"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def _cycle_time_means() -> list[Column]:
    means = {
        "avg_actual_cycle_time": "actual",
        "avg_standard_cycle_time": "standard",
        "avg_variance_minutes": "variance",
    }
    return [
        from_scaled(divide_and_round(col, f"n_{col}")).alias(name)
        for name, col in means.items()
    ]


def _flag_bottlenecks(stations: DataFrame) -> DataFrame:
    """Flag stations with ``variance_pct`` more than one sample standard deviation above the median.

    Both sides are squared and compared using integer arithmetic, so rounding errors cannot
    flag a station that is exactly at the threshold.
    """
    scaled_pct = scaled("variance_pct", 1)
    window = global_window()
    statistics = {
        "_n": F.count(scaled_pct).over(window),
        "_sum": F.sum(to_wide_decimal(scaled_pct)).over(window),
        "_squares": F.sum(to_wide_decimal(scaled_pct) * scaled_pct).over(window),
        "_median": F.median(scaled_pct).over(window),
    }
    n, total, sum_sq, median = (F.col(name) for name in statistics)
    twice_excess = to_wide_decimal(2 * scaled_pct - 2 * median)
    exceeds_stddev = twice_excess * twice_excess * n * (n - 1) > 4 * (
        n * sum_sq - total * total
    )
    return (
        stations.withColumns(statistics)
        .withColumn("is_bottleneck", is_true((twice_excess > 0) & exceeds_stddev))
        .drop(*statistics)
    )
