"""Downtime metrics: monthly trend, stoppage risk and paint changeover losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import clip, is_true, map_values, or_zero
from taktline.functions.dates import MONTH
from taktline.functions.exact import exact_sum
from taktline.functions.ordering import with_previous_row
from taktline.operators.context import with_car_columns, with_workplace
from taktline.sources.plant import Plant
from taktline.sources.schema import DOWNTIME, OPERATIONS

_PAINT_STATION_TYPE = "Painting"


def monthly_trend(station_days: DataFrame) -> DataFrame:
    """Sum operations, downtime events and downtime minutes per month across the whole line."""
    return station_days.groupBy(*MONTH).agg(
        F.sum("n_operations").alias("n_operations"),
        F.sum("n_downtime_events").alias("n_downtime_events"),
        exact_sum("total_downtime_minutes").alias("total_downtime_minutes"),
    )


def color_sequence(plant: Plant, order_by: str = "unit_id") -> DataFrame:
    """Return operations on known cars with the car's color and the previous color at the station.

    Operations are ordered by ``order_by`` (the serial number by default), with no reset between
    days or shifts. A window partitioned by station would put all of a station's operations in
    one task, so range partitioning is used instead.
    """
    operations = plant.operations.dropna(subset="station_id")
    partitions = plant.layout(OPERATIONS).partitions
    lagged_operations = with_previous_row(
        with_car_columns(
            operations, plant, "color_name", how="inner", partitions=partitions
        ),
        ["station_id", order_by, "operation_id"],
        ["station_id", "color_name"],
        "before",
        sample_from=plant.raw(OPERATIONS),
        partitions=partitions,
    )
    same_station = F.col("before.station_id") == F.col("station_id")
    return (
        lagged_operations.withColumn(
            "prev_color_name", F.when(same_station, F.col("before.color_name"))
        )
        .withColumn(
            "color_changed", is_true(F.col("color_name") != F.col("prev_color_name"))
        )
        .drop("before")
    )


def changeover_losses(plant: Plant) -> DataFrame:
    """Aggregate changeover stops and downtime minutes at paint stations by color transition."""
    is_changeover = (F.col("downtime_reason") == "Changeover") & (F.col(DOWNTIME) > 0)
    return (
        color_sequence(_filter_to_paint_stations(plant))
        .dropna(subset=["prev_color_name", "color_name"])
        .groupBy("prev_color_name", "color_name")
        .agg(
            F.count("*").alias("n_operations"),
            F.count_if(is_changeover).alias("n_changeover_stops"),
            or_zero(exact_sum(F.when(is_changeover, F.col(DOWNTIME)))).alias(
                "changeover_minutes"
            ),
        )
        .withColumn(
            "minutes_per_operation", F.col("changeover_minutes") / F.col("n_operations")
        )
    )


def stoppage_risk(plant: Plant) -> DataFrame:
    """Estimate the downtime probability, expected minutes and likely reason for each operation.

    The probability depends on color changes at paint stations, and on worker skill and shift
    at all other stations.
    """
    settings = plant.settings.downtime
    color_changes = color_sequence(_filter_to_paint_stations(plant)).select(
        "operation_id", "color_changed"
    )
    is_painting = F.col("station_type") == _PAINT_STATION_TYPE
    paint_probability = F.when(
        F.col("color_changed"), settings.color_change_probability
    ).otherwise(settings.same_color_probability)
    factor = map_values("skill_level", settings.skill_factors) * map_values(
        "shift_name", settings.shift_factors
    )
    other_probability = clip(
        settings.base_probability * factor, 0.0, settings.max_probability
    )
    probability = F.when(is_painting, paint_probability).when(
        ~is_painting, other_probability
    )
    minutes = F.when(is_painting, settings.changeover_minutes).otherwise(
        settings.stop_minutes
    )
    reason = F.when(is_painting, "Changeover").when(~is_painting, "Machine Failure")
    return (
        plant.operations.join(
            color_changes.filter("color_changed"), "operation_id", "left"
        )
        .transform(with_workplace, plant)
        .select(
            "operation_id",
            probability.alias("downtime_probability"),
            (probability * minutes).alias("expected_minutes"),
            reason.alias("likely_reason"),
        )
    )


def _filter_to_paint_stations(plant: Plant) -> Plant:
    """Return the plant with its operations filtered to paint stations before any shuffle."""
    paint_stations = plant.stations.filter(F.col("station_type") == _PAINT_STATION_TYPE)
    return plant.narrowed(
        OPERATIONS, lambda df: df.join(paint_stations, "station_id", "left_semi")
    )
