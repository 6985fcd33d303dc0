"""Demand-based order planning, unit release and order fulfilment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.columns import is_true, map_values, or_zero, weighted_choice
from taktline.functions.dates import (
    to_calendar_date,
    date_attributes,
    explode_calendar_dates,
    to_date_id,
)
from taktline.functions.exact import (
    FACTOR_SCALE,
    exact_sum,
    divide_and_round,
    to_scaled_factor,
    integer_divide,
    to_wide_decimal,
)
from taktline.functions.frames import global_window, repeat_rows
from taktline.functions.ordering import with_running_totals
from taktline.operators.dimensions import is_electric
from taktline.sources.plant import Plant
from taktline.sources.schema import ORDERS

OPTION_COLUMNS = ("color_name", "color_type", "upholstery_material", "upholstery_color")


def daily_targets(plant: Plant) -> DataFrame:
    """Compute daily demand and the production target after seasonal and weekend adjustments.

    Days whose target rounds to zero are dropped.
    """
    planning = plant.settings.planning
    month_factors = {
        month: to_scaled_factor(factor)
        for month, factor in enumerate(planning.month_factors, 1)
    }
    weekend_factors = {0: FACTOR_SCALE, 1: to_scaled_factor(planning.weekend_factor)}
    adjusted_demand = (
        to_wide_decimal("base_demand")
        * map_values("month", month_factors)
        * map_values("is_weekend", weekend_factors)
    )
    target = divide_and_round(adjusted_demand, FACTOR_SCALE**2, half_even=True)
    return (
        _get_valid_orders(plant)
        .groupBy("order_date_id", "day")
        .agg(F.sum("planned_quantity").alias("base_demand"))
        .withColumns(date_attributes("day", "month", "is_weekend"))
        .select("order_date_id", "base_demand", target.alias("daily_target"))
        .filter(F.col("daily_target") > 0)
    )


def split_into_lots(targets_df: DataFrame, lot_size: int) -> DataFrame:
    """Split each daily target into full lots plus a remainder, with sequential IDs across days.

    IDs are derived from a running total over the days, which avoids sorting the lots.
    """
    n_lots = integer_divide(F.col("daily_target") + lot_size - 1, lot_size)
    prior_days_window = global_window("order_date_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_df = targets_df.withColumn(
        "lots_before", or_zero(F.sum(n_lots).over(prior_days_window))
    )
    remaining_quantity = F.col("daily_target") - (F.col("lot_no") - 1) * lot_size
    return repeat_rows(daily_df, n_lots, "lot_no").select(
        (F.col("lots_before") + F.col("lot_no")).alias("plan_order_id"),
        "order_date_id",
        F.col("lot_no").cast("int"),
        "daily_target",
        F.least(remaining_quantity, F.lit(lot_size))
        .cast("int")
        .alias("planned_quantity"),
    )


def model_mix(plant: Plant) -> DataFrame:
    """Compute the planned production share and ordered units per model and day.

    The combined share of electric models ramps linearly over the calendar. Within the electric and
    non-electric groups, each model's share is proportional to its orders over the whole period.
    """
    calendar = plant.settings.calendar
    start_share, end_share = plant.settings.planning.electric_ramp
    daily_orders_df = (
        _get_valid_orders(plant)
        .groupBy("day", "model_id")
        .agg(F.sum("planned_quantity").alias("ordered_units"))
    )
    model_days_df = (
        plant.trims.groupBy("model_id")
        .agg(F.bool_or(is_electric()).alias("is_electric"))
        .withColumn("day", explode_calendar_dates(calendar))
        .join(daily_orders_df, ["day", "model_id"], "left")
        .fillna({"ordered_units": 0})
    )
    elapsed_fraction = F.datediff("day", F.lit(calendar.first_day)) / max(
        calendar.n_days - 1, 1
    )
    electric_share = start_share + (end_share - start_share) * elapsed_fraction
    group_share = F.when(F.col("is_electric"), electric_share).otherwise(
        1 - electric_share
    )
    group_orders = F.sum("ordered_units").over(Window.partitionBy("is_electric"))
    model_orders = F.sum("ordered_units").over(
        Window.partitionBy("is_electric", "model_id")
    )
    return model_days_df.withColumn("group_orders", group_orders).select(
        to_date_id("day").alias("date_id"),
        "model_id",
        "is_electric",
        (group_share * F.try_divide(model_orders, "group_orders")).alias(
            "planned_share"
        ),
        "ordered_units",
    )


def release_units(plant: Plant) -> DataFrame:
    """Explode each order into one row per planned unit, with a serial number and a shift.

    Serial numbers are derived from a running total over the orders, which avoids sorting the units.
    """
    planning = plant.settings.planning
    quantity = F.col("planned_quantity")
    orders_df = with_running_totals(
        plant.orders.filter(quantity > 0).drop("priority_level"),
        ["order_id"],
        {"last_serial": quantity},
        sample_from=plant.raw(ORDERS),
    )
    serial_number = F.col("last_serial") - quantity + F.col("unit_no")
    shift = weighted_choice(planning.shift_shares, planning.seed, "order_id", "unit_no")
    return repeat_rows(orders_df, quantity, "unit_no").select(
        F.format_string(planning.serial_format, serial_number).alias("unit_id"),
        "order_id",
        F.col("unit_no").cast("int"),
        "model_id",
        "trim_id",
        *OPTION_COLUMNS,
        F.col("order_date_id").alias("production_start_date_id"),
        F.col("order_date_id").alias("production_end_date_id"),
        shift.alias("shift_name"),
    )


def fulfilment(plant: Plant, finalized_df: DataFrame) -> DataFrame:
    """Summarize unit counts, QC passes, cost, lead time and fulfilment status for each order."""
    calendar = plant.settings.calendar
    is_final = F.col("is_final")
    order_totals_df = finalized_df.groupBy("order_id").agg(
        F.count("*").alias("n_released"),
        F.count_if(is_final).alias("n_finished"),
        F.count_if(is_final & (F.col("final_qc_status") == "Pass")).alias("n_passed"),
        exact_sum(F.when(is_final, F.col("total_cost"))).alias("total_cost"),
        F.max(F.when(is_final, F.col("production_end_date_id"))).alias("last_date_id"),
    )
    total_columns = ["n_released", "n_finished", "n_passed", "total_cost"]
    last_end_date, order_date = (
        to_calendar_date(name, calendar) for name in ("last_date_id", "order_date_id")
    )
    planned_quantity = F.col("planned_quantity")
    status = (
        F.when(~is_true(planned_quantity > 0), "invalid")
        .when(F.col("n_released") == 0, "not_started")
        .when(F.col("n_finished") < planned_quantity, "short")
        .when(F.col("n_finished") > planned_quantity, "over")
        .otherwise("complete")
    )
    return (
        plant.orders.join(order_totals_df, "order_id", "left")
        .fillna(0, total_columns)
        .select(
            "order_id",
            planned_quantity,
            *total_columns,
            F.datediff(last_end_date, order_date).alias("lead_days"),
        )
        .withColumn("fulfilment", status)
    )


def _get_valid_orders(plant: Plant) -> DataFrame:
    """Return orders with a positive quantity and a date in the calendar, added as ``day``."""
    orders_df = plant.orders.withColumn(
        "day", to_calendar_date("order_date_id", plant.settings.calendar)
    )
    return orders_df.filter(F.col("day").isNotNull() & (F.col("planned_quantity") > 0))
