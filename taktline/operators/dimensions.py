"""Dimensions derived from master data and settings: calendar, trim prices and capacities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import map_values
from taktline.functions.dates import date_attributes, explode_calendar_dates, to_date_id
from taktline.functions.exact import (
    FACTOR_SCALE,
    divide_and_round,
    scaled,
    to_scaled_factor,
    from_scaled,
    integer_divide,
)
from taktline.functions.frames import global_window
from taktline.sources.plant import Plant
from taktline.sources.schema import STANDARD_CYCLE_TIME


def is_electric() -> Column:
    """Return a predicate that matches electric cars in the trim table."""
    return F.col("engine_type") == "Electric"


def calendar_days(plant: Plant) -> DataFrame:
    """Return the date dimension: one row per calendar day with its id and attributes."""
    if plant.supplied_calendar is not None:
        return plant.supplied_calendar
    dates = plant.spark.range(1).select(
        explode_calendar_dates(plant.settings.calendar).alias("full_date")
    )
    dates_with_id = dates.select(to_date_id("full_date").alias("date_id"), "full_date")
    return dates_with_id.withColumns(date_attributes("full_date"))


def trim_prices(plant: Plant) -> DataFrame:
    """Return the price premium for every model and trim level, including combinations not sold."""
    premiums = plant.settings.product.trim_premiums
    premium_rate = map_values(
        "trim_name", {name: to_scaled_factor(value) for name, value in premiums.items()}
    )
    premium = divide_and_round(
        scaled("base_price") * premium_rate, FACTOR_SCALE, half_even=True
    )
    models = plant.trims.groupBy("model_id").agg(
        *[
            F.min_by(name, "trim_id").alias(name)
            for name in ("model_name", "base_price")
        ]
    )
    model_trims = models.select(
        "*", F.posexplode(F.lit(list(premiums))).alias("level", "trim_name")
    )
    return model_trims.select(
        F.row_number()
        .over(global_window("model_id", "level"))
        .cast("long")
        .alias("ladder_id"),
        "model_id",
        "model_name",
        "trim_name",
        "base_price",
        from_scaled(premium).alias("price_premium"),
    )


def station_capacities(plant: Plant) -> DataFrame:
    """Return each station's cycle time and capacity in cars per shift, with the line's takt time.

    Stations without a standard cycle time default to the takt time.
    """
    line = plant.settings.line
    takt_time = F.lit(line.shifts_per_day * line.shift_minutes / line.daily_target)
    cycle_time = F.greatest(
        F.coalesce(STANDARD_CYCLE_TIME, takt_time), F.lit(float(line.min_cycle_minutes))
    )
    label = F.format_string(
        "%s - Station %02d", "station_type", "station_sequence_order"
    )
    capacity = integer_divide(line.shift_minutes * 100, scaled(cycle_time))
    return plant.stations.select(
        "station_id",
        label.alias("station_label"),
        takt_time.alias("takt_minutes"),
        cycle_time.alias("cycle_minutes"),
        capacity.cast("int").alias("max_capacity_per_shift"),
        (cycle_time > takt_time).alias("exceeds_takt"),
    )
