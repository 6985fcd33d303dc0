"""Rolling operations, material and defects up to each car."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import or_zero
from taktline.functions.dates import to_calendar_date, to_date_id
from taktline.functions.exact import (
    FACTOR_SCALE,
    exact_sum,
    divide_and_round,
    scaled,
    to_scaled_factor,
    from_scaled,
    integer_divide,
    to_wide_decimal,
)
from taktline.functions.frames import global_window, aggregate_to_rows
from taktline.functions.joins import fits_broadcast, lookup, split_by_candidate_keys
from taktline.operators.orders import OPTION_COLUMNS
from taktline.operators.scope import with_day
from taktline.sources.plant import Plant
from taktline.sources.schema import (
    ACTUAL_CYCLE_TIME,
    ALLOWED_VALUES,
    DEFECTS,
    DOWNTIME,
    MEASURES,
    OPERATIONS,
    UNITS,
    USAGE,
)

QC_STATUSES = ALLOWED_VALUES["final_qc_status"]

# Labor cost involves a division by 60, so it may be a repeating decimal. This column stores it
# exactly as a scaled integer (LABOR_UNITS_PER_CENT = one cent) for rounded totals and means.
EXACT_LABOR_COLUMN = "exact_labor_cost"
LABOR_UNITS_PER_CENT = 100 * 60 * FACTOR_SCALE
FINALIZED_COLUMNS = (
    *UNITS.columns,
    "production_end_date_id",
    *MEASURES,
    "final_qc_status",
    "is_final",
    EXACT_LABOR_COLUMN,
)


def labor_rollup(plant: Plant) -> DataFrame:
    """Aggregate labor hours, cycle time including downtime, and burdened labor cost per unit."""
    burden_factor = to_scaled_factor(plant.settings.costing.labor_burden)
    return (
        plant.distinct(OPERATIONS, "unit_id", "worker_id", ACTUAL_CYCLE_TIME, DOWNTIME)
        .dropna(subset="unit_id")
        .join(plant.workers.select("worker_id", "hourly_wage"), "worker_id", "left")
        .groupBy("unit_id")
        .agg(
            (or_zero(F.sum(scaled(ACTUAL_CYCLE_TIME))) / 6000).alias(
                "total_actual_labor_hours"
            ),
            or_zero(exact_sum(F.col(ACTUAL_CYCLE_TIME) + F.col(DOWNTIME))).alias(
                "total_actual_cycle_time_minutes"
            ),
            (
                or_zero(
                    F.sum(
                        to_wide_decimal(
                            scaled(ACTUAL_CYCLE_TIME) * scaled("hourly_wage")
                        )
                    )
                )
                * burden_factor
            ).alias(EXACT_LABOR_COLUMN),
        )
        .withColumn(
            "total_labor_cost",
            F.col(EXACT_LABOR_COLUMN).cast("double") / (100 * LABOR_UNITS_PER_CENT),
        )
    )


def material_rollup(plant: Plant) -> DataFrame:
    """Sum material cost per unit."""
    usage = plant.distinct(USAGE, "unit_id", "total_cost").dropna(subset="unit_id")
    cost = or_zero(exact_sum("total_cost"))
    return usage.groupBy("unit_id").agg(cost.alias("total_material_cost"))


def quality_rollup(plant: Plant) -> DataFrame:
    """Sum rework cost per unit with defects, and derive its QC status from the worst resolution.

    A car whose defects were all accepted with deviation passes, but still incurs their cost.
    """
    status = (
        F.when(F.bool_or(F.col("resolution") == "scrap"), "Fail")
        .when(F.bool_or(F.col("resolution") == "rework"), "Rework")
        .otherwise("Pass")
    )
    return (
        plant.distinct(DEFECTS, "unit_id", "resolution", "rework_cost")
        .dropna(subset="unit_id")
        .groupBy("unit_id")
        .agg(
            or_zero(exact_sum("rework_cost")).alias("total_rework_cost"),
            status.alias("final_qc_status"),
        )
    )


def finalize(plant: Plant) -> DataFrame:
    """Return every car with its measures, end date and QC status.

    A car is final once it has operations, material and a start date in the calendar. Each fact
    table is aggregated to one row per car first, so a car with many rows cannot skew the joins.
    """
    non_labor_cents = scaled("total_material_cost") + scaled("total_rework_cost")
    exact_total = to_wide_decimal(non_labor_cents) * LABOR_UNITS_PER_CENT + F.col(
        EXACT_LABOR_COLUMN
    )
    total_cost = from_scaled(
        divide_and_round(exact_total, LABOR_UNITS_PER_CENT, half_even=True)
    )
    is_final = (
        F.col(EXACT_LABOR_COLUMN).isNotNull()
        & F.col("total_material_cost").isNotNull()
        & F.col("start_day").isNotNull()
    )
    return (
        plant.units.join(labor_rollup(plant), "unit_id", "left")
        .join(material_rollup(plant), "unit_id", "left")
        .join(quality_rollup(plant), "unit_id", "left")
        .fillna({"total_rework_cost": 0.0, "final_qc_status": "Pass"})
        .withColumn("total_cost", total_cost)
        .transform(_with_end_date, plant)
        .withColumn("is_final", is_final)
        .select(*FINALIZED_COLUMNS)
    )


def filter_to_serials(plant: Plant, serials: DataFrame) -> Plant:
    """Filter the plant's units and their fact tables to the given distinct serial numbers.

    If ``serials`` is too large to broadcast, operations, defects and usage are only prefiltered, so
    rows for other cars may remain. :func:`finalize` drops those when joining the rollups to the cars.
    """
    for spec in (UNITS, OPERATIONS, DEFECTS, USAGE):
        semi_join = partial(
            lookup, table=serials, on=["unit_id"], row_id=spec.key, how="left_semi"
        )
        if fits_broadcast(serials):
            plant = plant.narrowed(spec, semi_join)
        else:
            prefiltered = plant.narrowed(
                spec,
                lambda df: split_by_candidate_keys(df, serials.select("unit_id"))[0],
            )
            # Deduplicate before shuffling: duplicates share a row ID, so salting cannot spread them.
            deduplicated = prefiltered.distinct(spec)
            if spec == UNITS:
                deduplicated = semi_join(
                    deduplicated, sample_from=prefiltered.raw(spec)
                )
            plant = plant.with_tables({spec: deduplicated}, unique=True)
    return plant


def get_finished_cars(
    plant: Plant, finalized: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return final cars of known trims, with model, options, dates, measures and exact labor cost."""
    model_columns = ("model_name", "segment", "engine_type", "trim_name")
    return (
        finalized.filter("is_final")
        .join(plant.trims.select("trim_id", *model_columns), "trim_id")
        .transform(with_day, plant, "production_start_date_id", "start_")
        .transform(with_day, plant, "production_end_date_id", "end_")
        .select(
            "unit_id",
            *extra_columns,
            *model_columns,
            *OPTION_COLUMNS,
            "shift_name",
            F.col("start_full_date").alias("production_start_date"),
            *[f"start_{name}" for name in ("year", "quarter", "month", "month_name")],
            F.col("end_full_date").alias("production_end_date"),
            *MEASURES,
            "final_qc_status",
            EXACT_LABOR_COLUMN,
        )
    )


def get_unfinished_cars(finalized: DataFrame) -> DataFrame:
    """Return the cars that are not final, listing their missing inputs in ``lacks``."""
    required = {
        "operations": "total_labor_cost",
        "material": "total_material_cost",
        "start date": "production_end_date_id",
    }
    missing = F.concat_ws(
        ", ", *[F.when(F.col(name).isNull(), label) for label, name in required.items()]
    )
    return finalized.filter(~F.col("is_final")).select(
        *UNITS.columns, missing.alias("lacks")
    )


def count_by_qc_status(finalized: DataFrame) -> DataFrame:
    """Count cars for each QC status present in the data."""
    return finalized.groupBy("final_qc_status").agg(F.count("*").alias("n_units"))


def compute_qc_status_shares(cars: DataFrame) -> DataFrame:
    """Return the count and percentage of cars per QC status, including statuses with no cars."""
    counts = {
        status: F.count_if(F.col("final_qc_status") == status) for status in QC_STATUSES
    }
    shares = [
        {
            "final_qc_status": status,
            "n_units": n,
            "pct_units": F.try_divide(100 * n, F.count("*")),
        }
        for status, n in counts.items()
    ]
    return aggregate_to_rows(cars, shares)


def find_outcome_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cars whose total cost, QC status or end date differs between two snapshots."""
    outcome_columns = {
        "total_cost": "total_cost",
        "qc_status": "final_qc_status",
        "end_date_id": "production_end_date_id",
    }
    outcome = F.struct(
        *[F.col(column).alias(name) for name, column in outcome_columns.items()]
    )
    diff_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in outcome_columns
        for side in ("old", "new")
    ]
    return (
        old.select("unit_id", outcome.alias("old"))
        .join(new.select("unit_id", outcome.alias("new")), "unit_id")
        .filter(F.col("old") != F.col("new"))
        .select("unit_id", *diff_columns)
    )


def _with_end_date(cars: DataFrame, plant: Plant) -> DataFrame:
    """Add the end date: the start date plus one day per full or partial shift after the first.

    The result is capped at the last calendar day. With a supplied calendar, ``start_day`` is a row
    number, so dates missing from the calendar are skipped.
    """
    scaled_shift_minutes = plant.settings.line.shift_minutes * 100
    calendar = plant.settings.calendar
    extra_shifts = integer_divide(
        scaled("total_actual_cycle_time_minutes") - 1, scaled_shift_minutes
    )
    day_offset = F.least(F.greatest(extra_shifts, F.lit(0)), "days_left").cast("int")
    if plant.supplied_calendar is None:
        return (
            cars.withColumn(
                "start_day", to_calendar_date("production_start_date_id", calendar)
            )
            .withColumn("days_left", F.datediff(F.lit(calendar.last_day), "start_day"))
            .withColumn("end_day", F.date_add("start_day", day_offset))
            .withColumn("production_end_date_id", to_date_id("end_day"))
        )
    day_number = F.row_number().over(global_window("date_id"))
    days = plant.supplied_calendar.select(
        "date_id",
        day_number.alias("day"),
        (F.count("*").over(global_window()) - day_number).alias("left"),
    )
    start_days = days.toDF("production_start_date_id", "start_day", "days_left")
    end_days = days.select(F.col("date_id").alias("production_end_date_id"), "day")
    return (
        cars.join(start_days, "production_start_date_id", "left")
        .withColumn("day", F.col("start_day") + day_offset)
        .join(end_days, "day", "left")
    )
