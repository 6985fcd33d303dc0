"""Overall equipment effectiveness (OEE): availability times performance times quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import is_true, or_zero
from taktline.functions.dates import MONTH
from taktline.functions.exact import (
    rounded_mean,
    divide_and_round,
    rounded_ratio,
    scaled,
    from_scaled,
    to_wide_decimal,
)
from taktline.functions.frames import global_window, union_all
from taktline.operators.scope import STATION_COLUMNS, filter_to_scope
from taktline.operators.tallies import STATION_DAY_KEYS, roll_up
from taktline.sources.plant import Plant
from taktline.sources.schema import ACTUAL_CYCLE_TIME, DOWNTIME, STANDARD_CYCLE_TIME

RATIO_COLUMNS = ("availability", "performance", "quality", "oee")
_DECIMAL_PLACES = 4
# Maps each downtime reason to its output column.
_STOP_COLUMNS = {
    "Machine Failure": "failure_minutes",
    "Material Shortage": "shortage_minutes",
    "Changeover": "changeover_minutes",
}


def compute_daily_oee(plant: Plant, tallies_df: DataFrame) -> DataFrame:
    """Compute OEE and its factors for each station and day with operations."""
    return compute_oee_ratios(plant, compute_daily_totals(plant, tallies_df))


def compute_daily_totals(plant: Plant, tallies_df: DataFrame) -> DataFrame:
    """Sum operations, defects and durations (in hundredths of a minute) per station and date ID.

    Both fact tables go through a single aggregation with no join, so this also runs on streams.
    """
    operations_df = tallies_df.select(
        *STATION_DAY_KEYS,
        F.col("n_operations").alias("n_ops"),
        "actual",
        "standard",
        "downtime",
    )
    defects_df = plant.defects.select(
        "station_id",
        F.col("detected_date_id").alias("date_id"),
        F.lit(1).alias("n_defects"),
    )
    return roll_up(union_all([operations_df, defects_df]), *STATION_DAY_KEYS).fillna(
        {"n_defects": 0}
    )


def compute_oee_ratios(plant: Plant, totals_df: DataFrame) -> DataFrame:
    """Compute availability, performance, quality and OEE from :func:`compute_daily_totals`.

    Ratios are not clamped: faster-than-standard work gives performance above 1, and more defects
    than operations gives negative quality. Defects on station-days without operations are ignored.
    """
    total_time = F.col("actual") + F.col("downtime")
    good_count = F.col("n_ops") - F.col("n_defects")
    # Actual time cancels out of the product, but performance and OEE are undefined if it is zero.
    oee = rounded_ratio(
        to_wide_decimal("standard") * good_count,
        to_wide_decimal(total_time) * F.col("n_ops"),
        _DECIMAL_PLACES,
    )
    return filter_to_scope(totals_df.filter(F.col("n_ops") > 0), plant).select(
        *STATION_COLUMNS,
        "full_date",
        *MONTH,
        "n_ops",
        "n_defects",
        rounded_ratio("actual", total_time, _DECIMAL_PLACES).alias("availability"),
        rounded_ratio("standard", "actual", _DECIMAL_PLACES).alias("performance"),
        rounded_ratio(good_count, "n_ops", _DECIMAL_PLACES).alias("quality"),
        F.when(F.col("actual") != 0, oee).alias("oee"),
    )


def monthly_station_oee(daily_df: DataFrame) -> DataFrame:
    """Aggregate totals and mean ratios per station and month, weighting each day equally."""
    totals = [F.sum(name).alias(name) for name in ("n_ops", "n_defects")]
    return daily_df.groupBy(*STATION_COLUMNS, *MONTH).agg(
        *totals, *_mean_aggregates(*RATIO_COLUMNS)
    )


def monthly_line_oee(daily_df: DataFrame) -> DataFrame:
    """Compute line-wide mean ratios per month, weighting each station-day equally."""
    return daily_df.groupBy(*MONTH).agg(*_mean_aggregates(*RATIO_COLUMNS))


def worst_stations(daily_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the stations with the lowest mean OEE, along with their mean OEE factors."""
    return (
        daily_df.groupBy("station_name", "station_type")
        .agg(*_mean_aggregates("oee", "availability", "performance", "quality"))
        .orderBy("avg_oee", "station_name", "station_type")
        .limit(limit)
    )


def station_ranking(daily_df: DataFrame, target_oee: float) -> DataFrame:
    """Rank stations by mean OEE, adding the line-wide mean and whether each meets the target."""
    stations_df = daily_df.groupBy("station_id", "station_name").agg(
        *_mean_aggregates("oee"),
        F.sum(scaled("oee", _DECIMAL_PLACES)).alias("total"),
        F.count("oee").alias("n_days"),
    )
    line_total, line_days = (
        F.sum(name).over(global_window()) for name in ("total", "n_days")
    )
    rank = F.rank().over(global_window(F.desc("avg_oee")))
    return stations_df.select(
        "station_id",
        "station_name",
        "avg_oee",
        F.when(F.col("avg_oee").isNotNull(), rank).alias("oee_rank"),
        from_scaled(divide_and_round(line_total, line_days), _DECIMAL_PLACES).alias(
            "line_oee"
        ),
        is_true(F.col("avg_oee") >= target_oee).alias("meets_target"),
    )


def loss_breakdown(plant: Plant) -> DataFrame:
    """Sum lost minutes by cause per station and month, and find the most affected OEE factor."""
    downtime = F.when(F.col(DOWNTIME) > 0, scaled(DOWNTIME))
    reason = F.col("downtime_reason")
    downtime_exprs = {
        name: F.when(reason == cause, downtime) for cause, name in _STOP_COLUMNS.items()
    }
    downtime_exprs["other_stop_minutes"] = F.when(
        ~is_true(reason.isin(*_STOP_COLUMNS)), downtime
    )
    loss_exprs = downtime_exprs | {
        "speed_loss_minutes": scaled(ACTUAL_CYCLE_TIME) - scaled(STANDARD_CYCLE_TIME),
        "rework_minutes": F.col("rework"),
    }
    rework_df = plant.defects.groupBy("operation_id").agg(
        F.sum(scaled("rework_time_minutes")).alias("rework")
    )
    daily_df = (
        plant.operations.join(rework_df, "operation_id", "left")
        .groupBy(*STATION_DAY_KEYS)
        .agg(*[F.sum(loss).alias(name) for name, loss in loss_exprs.items()])
    )
    monthly_df = (
        filter_to_scope(daily_df, plant)
        .groupBy("station_id", "year", "month")
        .agg(*[or_zero(F.sum(name)).alias(name) for name in loss_exprs])
    )

    total_downtime = sum(F.col(name) for name in downtime_exprs)
    max_loss = F.greatest(total_downtime, "speed_loss_minutes", "rework_minutes")
    main_loss = (
        F.when(total_downtime == max_loss, "availability")
        .when(F.col("speed_loss_minutes") == max_loss, "performance")
        .otherwise("quality")
    )
    return monthly_df.select(
        "station_id",
        "year",
        "month",
        *[from_scaled(name).alias(name) for name in loss_exprs],
        F.when(max_loss > 0, main_loss).alias("main_loss"),
    )


def _mean_aggregates(*column_names: str) -> list[Column]:
    return [
        rounded_mean(name, _DECIMAL_PLACES).alias(f"avg_{name}")
        for name in column_names
    ]
