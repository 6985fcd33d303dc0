"""Bill of materials (BOM) generation, per-unit costing and reconciliation with actual usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.columns import map_values, or_zero, seeded_hash
from taktline.functions.dates import to_calendar_date
from taktline.functions.exact import (
    FACTOR_SCALE,
    exact_sum,
    divide_and_round,
    scaled,
    to_scaled_factor,
    from_scaled,
    to_wide_decimal,
)
from taktline.functions.frames import (
    global_window,
    create_local_dataframe,
    repartition_for_explode,
    union_all,
)
from taktline.functions.joins import broadcast_if_small
from taktline.functions.layout import PartitionLayout
from taktline.functions.ordering import with_running_totals
from taktline.operators.dimensions import is_electric
from taktline.sources.plant import Plant
from taktline.sources.schema import ORDERS, UNITS, USAGE

TRIM_KEY = ["model_id", "trim_id"]


def trim_quotas(plant: Plant) -> DataFrame:
    """Compute each trim's part quota per category: the core plus its own and inherited extras."""
    product = plant.settings.product
    extras = [
        (trim_name, category, count)
        for trim_name, counts in product.trim_extras.items()
        for category, count in counts.items()
    ]
    categories = {
        *product.core_quotas,
        *product.electric_quotas,
        *(extra[1] for extra in extras),
    }
    electric_quota = F.when(
        is_electric(), map_values("part_category", product.electric_quotas)
    )
    core_quota = F.coalesce(
        electric_quota, map_values("part_category", product.core_quotas), F.lit(0)
    )
    cumulative_window = Window.partitionBy("model_id", "part_category").orderBy(
        "trim_id"
    )
    return (
        plant.trims.withColumn("part_category", F.explode(F.lit(sorted(categories))))
        .join(
            create_local_dataframe(
                plant.spark, extras, "trim_name string, part_category string, extra int"
            ),
            ["trim_name", "part_category"],
            "left",
        )
        .withColumn(
            "quota", core_quota + or_zero(F.sum("extra").over(cumulative_window))
        )
        .select(*TRIM_KEY, "part_category", "quota")
    )


def generate_bom(plant: Plant) -> DataFrame:
    """Generate a bill of materials for every trim.

    Parts are ranked by a seeded hash within each model and category, and each trim takes the
    top-ranked parts up to its quota. A higher trim's BOM is thus a superset of the lower trims'.
    """
    quotas_df = trim_quotas(plant)
    partition_keys = ["model_id", "part_category"]
    sort_hash = seeded_hash(plant.settings.product.seed, "model_id", "part_id")
    ranked_parts_df = (
        quotas_df.select(*partition_keys)
        .distinct()
        .join(plant.parts.select("part_category", "part_id"), "part_category")
        .withColumn(
            "slot",
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(sort_hash)),
        )
    )
    bom_line_key = [*TRIM_KEY, "part_category", "slot"]
    return (
        quotas_df.join(ranked_parts_df, partition_keys)
        .filter(F.col("slot") <= F.col("quota"))
        .select(
            F.row_number()
            .over(global_window(*bom_line_key))
            .cast("long")
            .alias("bom_id"),
            *bom_line_key,
            "part_id",
            F.lit(1).alias("quantity_required"),
        )
    )


def select_representative_parts(plant: Plant) -> DataFrame:
    """Select the most expensive part to represent each trim and station-installed category."""
    is_station_category = F.col("part_category").isin(
        *plant.settings.line.part_categories.values()
    )
    part = F.struct(
        "part_id",
        F.col("complexity_score").alias("part_complexity_score"),
        "primary_supplier_id",
    )
    sort_key = F.struct(-F.col("unit_cost"), "bom_id")
    return (
        plant.bom.join(plant.parts.filter(is_station_category), "part_id")
        .groupBy(*TRIM_KEY, "part_category")
        .agg(F.min_by(part, sort_key).alias("part"))
        .select(*TRIM_KEY, "part_category", "part.*")
    )


def inflation_adjusted_cents(as_of_date: Column, plant: Plant) -> Column:
    """Return ``unit_cost`` in cents on a date, with simple inflation since the calendar start."""
    scaled_year = 365 * FACTOR_SCALE
    elapsed_days = F.datediff(
        as_of_date, F.lit(plant.settings.calendar.first_day)
    ).cast("long")
    price_index = scaled_year + elapsed_days * to_scaled_factor(
        plant.settings.costing.annual_inflation
    )
    return divide_and_round(
        scaled("unit_cost") * price_index, scaled_year, half_even=True
    )


def weekly_requirements(plant: Plant) -> DataFrame:
    """Compute the required quantity, planned spend and purchase deadline per part and week.

    Orders are pre-aggregated by trim and day, so only the aggregated rows fan out into parts.
    """
    demand_df = (
        plant.distinct(ORDERS, *TRIM_KEY, "order_date_id", "planned_quantity")
        .filter(F.col("planned_quantity") > 0)
        .groupBy(
            *TRIM_KEY,
            to_calendar_date("order_date_id", plant.settings.calendar).alias("day"),
        )
        .agg(F.count("*").alias("n_orders"), F.sum("planned_quantity").alias("cars"))
        .dropna(subset="day")
    )
    bom_df = (
        plant.bom.filter(F.col("quantity_required") > 0)
        .groupBy(*TRIM_KEY, "part_id")
        .agg(F.sum("quantity_required").alias("per_car"))
    )
    parts_df = plant.parts.withColumnRenamed("primary_supplier_id", "supplier_id")
    required_quantity = F.col("cars") * F.col("per_car")
    week_start = F.date_sub("day", F.weekday("day"))
    return (
        demand_df.join(bom_df, TRIM_KEY)
        .join(parts_df, "part_id", "left")
        .join(plant.suppliers, "supplier_id", "left")
        .groupBy("part_id", week_start.alias("week_start"), "supplier_id")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum(required_quantity).alias("required_quantity"),
            from_scaled(
                F.sum(
                    to_wide_decimal(required_quantity)
                    * inflation_adjusted_cents(F.col("day"), plant)
                )
            ).alias("planned_spend"),
            F.min(F.date_sub("day", F.col("avg_lead_time_days"))).alias(
                "purchase_by_date"
            ),
        )
    )


def planned_usage(plant: Plant) -> DataFrame:
    """Expand each unit into its BOM lines, priced with simple inflation up to its start date.

    A unit without a BOM keeps one row with null part columns. Usage IDs are assigned in serial
    and BOM line order from a running total over units, so the much larger result is never shuffled.
    """
    line_no = F.row_number().over(Window.partitionBy(*TRIM_KEY).orderBy("bom_id"))
    bom_lines_df = plant.bom.withColumn("line_no", line_no).join(
        plant.parts, "part_id", "left"
    )
    line_counts_df = plant.bom.groupBy(*TRIM_KEY).agg(F.count("*").alias("n_lines"))
    units_df = with_running_totals(
        plant.units.join(line_counts_df, TRIM_KEY, "left").fillna({"n_lines": 1}),
        ["unit_id"],
        {"last_id": F.col("n_lines")},
        sample_from=plant.raw(UNITS),
    )

    start_date = to_calendar_date("production_start_date_id", plant.settings.calendar)
    usage_id = F.col("last_id") - F.col("n_lines") + F.coalesce("line_no", F.lit(1))
    return (
        repartition_for_explode(units_df, "unit_id")
        .withColumn("start", start_date)
        .join(broadcast_if_small(bom_lines_df, bounded_by=plant.bom), TRIM_KEY, "left")
        .withColumn("cents", inflation_adjusted_cents(F.col("start"), plant))
        .select(
            usage_id.alias("usage_id"),
            "unit_id",
            "bom_id",
            "part_id",
            F.col("primary_supplier_id").alias("supplier_id"),
            F.col("quantity_required").alias("quantity_used"),
            from_scaled("cents").alias("unit_cost_at_time"),
            from_scaled(F.col("cents") * F.col("quantity_required")).alias(
                "total_cost"
            ),
        )
    )


def reconcile_usage(plant: Plant) -> DataFrame:
    """Return mismatches between booked and planned quantities for each known unit and part.

    Planned and booked rows are unioned and aggregated to avoid a full outer join. Only the few
    mismatches are then checked against the units table, using a sort-merge join so that no task
    has to hold that entire table.
    """
    units_df = repartition_for_explode(plant.units, "unit_id")
    planned_df = units_df.join(plant.bom, TRIM_KEY).select(
        "unit_id", "part_id", "quantity_required"
    )
    booked_df = plant.distinct(
        USAGE, "unit_id", "part_id", "quantity_used", "total_cost"
    )
    planned_quantity = F.col("planned_quantity")
    booked_quantity = F.col("booked_quantity")
    mismatch_type = (
        F.when(planned_quantity == 0, "unplanned")
        .when(booked_quantity == 0, "missing")
        .when(booked_quantity < planned_quantity, "short")
        .otherwise("excess")
    )

    def aggregate_usage(df: DataFrame) -> DataFrame:
        return df.groupBy("unit_id", "part_id").agg(
            or_zero(F.sum("quantity_required")).alias("planned_quantity"),
            or_zero(F.sum("quantity_used")).alias("booked_quantity"),
            or_zero(exact_sum("total_cost")).alias("booked_cost"),
        )

    raw_dfs = (plant.raw(UNITS).join(plant.bom, TRIM_KEY), plant.raw(USAGE))
    return (
        PartitionLayout.of(union_all(df.select("unit_id") for df in raw_dfs), "unit_id")
        .aggregate(
            union_all([planned_df, booked_df.dropna(subset=["unit_id", "part_id"])]),
            aggregate_usage,
        )
        .filter(planned_quantity != booked_quantity)
        .join(plant.units.hint("merge"), "unit_id", "left_semi")
        .withColumn("finding", mismatch_type)
    )
