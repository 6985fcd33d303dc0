"""Cross-field and cross-table consistency checks that key and row constraints do not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.exact import scaled, to_wide_decimal
from taktline.functions.frames import aggregate_to_rows, union_all
from taktline.functions.joins import lookup
from taktline.operators.corrections import get_matching_stored_rows
from taktline.operators.units import EXACT_LABOR_COLUMN, LABOR_UNITS_PER_CENT
from taktline.sources.plant import Plant
from taktline.sources.schema import (
    DEFECTS,
    DOWNTIME,
    MEASURES,
    OPERATIONS,
    ORDERS,
    UNITS,
    USAGE,
    TableSpec,
)

_END_DATE = "production_end_date_id"
_STATUS = "final_qc_status"
_VARIANT_COLUMNS = (
    "model_id",
    "trim_id",
    "color_name",
    "upholstery_material",
    "upholstery_color",
)


def find_unit_violations(finalized: DataFrame) -> DataFrame:
    """Return one row per car, column and rule for null or negative totals and null end dates."""

    def build_violation(is_violated: Column, name: str, rule: str) -> Column:
        labels = F.lit(name).alias("column_name"), F.lit(rule).alias("rule_name")
        return F.when(
            is_violated,
            F.struct(*labels, F.col(name).cast("double").alias("bad_value")),
        )

    violations = [
        build_violation(F.col(name).isNull(), name, "not_null")
        for name in (_END_DATE, *MEASURES)
    ]
    violations += [
        build_violation(F.col(name) < 0, name, "non_negative") for name in MEASURES
    ]
    return finalized.select(
        "unit_id", F.inline(F.array_compact(F.array(*violations))), "is_final"
    )


def find_booking_mismatches(booked: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return one row per stored value that differs from its recomputed value.

    Totals have a tolerance of 0.01. The status and end date must match exactly.
    """
    stored, expected = F.col("stored"), F.col("fresh")

    def exceeds_tolerance(name: str) -> Column:
        # Hours and labor cost involve a division by 60, so compare them in their own exact units.
        units_per_hundredth, exact_value = {
            "total_actual_labor_hours": (60, scaled(expected[name] * 60)),
            "total_labor_cost": (LABOR_UNITS_PER_CENT, expected[EXACT_LABOR_COLUMN]),
        }.get(name, (1, scaled(expected[name])))
        hundredths = to_wide_decimal(stored[name].try_cast("decimal(26, 2)") * 100)
        return F.coalesce(
            F.abs(hundredths * units_per_hundredth - exact_value) > units_per_hundredth,
            F.lit(True),
        )

    def build_mismatch(name: str, is_mismatch: Column) -> Column:
        fields = [
            (record[name] if (name == _STATUS) == (kind == "status") else F.lit(None))
            .cast(data_type)
            .alias(f"{source}_{kind}")
            for kind, data_type in (("value", "double"), ("status", "string"))
            for source, record in (("stored", stored), ("recomputed", expected))
        ]
        return F.when(is_mismatch, F.struct(F.lit(name).alias("column_name"), *fields))

    mismatches = [build_mismatch(name, exceeds_tolerance(name)) for name in MEASURES]
    mismatches += [
        build_mismatch(name, ~stored[name].eqNullSafe(expected[name]))
        for name in (_END_DATE, _STATUS)
    ]
    audited_columns = (*MEASURES, _END_DATE, _STATUS)
    recomputed = recomputed.select(
        "unit_id", F.struct(*audited_columns, EXACT_LABOR_COLUMN).alias("fresh")
    )
    return (
        booked.select("unit_id", F.struct(*audited_columns).alias("stored"))
        .join(recomputed, "unit_id")
        .select("unit_id", F.inline(F.array_compact(F.array(*mismatches))))
    )


def count_consistency_violations(plant: Plant) -> DataFrame:
    """Count the distinct rows checked and the violations found for each consistency rule."""

    def count_by_rule(check_results: DataFrame) -> DataFrame:
        aggregates = [
            {
                "rule_name": rule,
                "n_checked": F.count(rule),
                "n_violations": F.count_if(~F.col(rule)),
            }
            for rule in check_results.columns[1:]
        ]
        return aggregate_to_rows(check_results, aggregates)

    return union_all(map(count_by_rule, _check_consistency(plant).values()))


def find_consistency_violations(plant: Plant) -> DataFrame:
    """Return the table and key of each distinct row, once per consistency rule it violates."""

    def list_table_violations(table: TableSpec, check_results: DataFrame) -> DataFrame:
        violated_rules = F.array(
            *(F.when(~F.col(rule), rule) for rule in check_results.columns[1:])
        )
        return check_results.select(
            F.explode(F.array_compact(violated_rules)).alias("rule_name"),
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("key_value"),
        )

    return union_all(
        list_table_violations(table, results)
        for table, results in _check_consistency(plant).items()
    )


def _check_consistency(plant: Plant) -> dict[TableSpec, DataFrame]:
    """Return row keys and a pass flag per rule for each fact table; null means not evaluable."""
    usage = plant.distinct(USAGE, "quantity_used", "unit_cost_at_time", "total_cost")
    total_matches = scaled("total_cost") == to_wide_decimal(
        scaled("unit_cost_at_time")
    ) * F.col("quantity_used")
    return {
        UNITS: _check_unit_consistency(plant),
        OPERATIONS: _check_operation_consistency(plant),
        DEFECTS: _check_defect_consistency(plant),
        USAGE: usage.select("usage_id", total_matches.alias("usage_total")),
    }


def _check_unit_consistency(plant: Plant) -> DataFrame:
    is_complete = ~F.array_contains(F.array(*map(F.isnull, _VARIANT_COLUMNS)), True)
    variant = F.when(is_complete, F.struct(*_VARIANT_COLUMNS))
    orders = plant.distinct(ORDERS, *_VARIANT_COLUMNS, "order_date_id")
    orders = orders.select("order_id", variant.alias("ordered"), "order_date_id")
    trims = plant.trims.select("trim_id", F.col("model_id").alias("model_of_trim"))
    cars = lookup(
        plant.units,
        orders,
        ["order_id"],
        row_id="unit_id",
        sample_from=plant.raw(UNITS),
    )
    return cars.join(trims, "trim_id", "left").select(
        "unit_id",
        (F.col("model_id") == F.col("model_of_trim")).alias("unit_model"),
        (variant == F.col("ordered")).alias("unit_as_ordered"),
        (F.col("production_start_date_id") >= F.col("order_date_id")).alias(
            "unit_date"
        ),
    )


def _check_operation_consistency(plant: Plant) -> DataFrame:
    operations = plant.distinct(
        OPERATIONS, "unit_id", "date_id", DOWNTIME, "downtime_reason"
    )
    reason_matches_downtime = F.col("downtime_reason").isNotNull() == (
        F.col(DOWNTIME) > 0
    )
    return lookup(
        operations.withColumn("stop_reason", reason_matches_downtime),
        plant.distinct(UNITS, "production_start_date_id"),
        ["unit_id"],
        row_id="operation_id",
        sample_from=plant.raw(OPERATIONS),
    ).select(
        "operation_id",
        (F.col("date_id") >= F.col("production_start_date_id")).alias("operation_date"),
        "stop_reason",
    )


def _check_defect_consistency(plant: Plant) -> DataFrame:
    """Check defects against operations and part usage.

    Both fact tables are much larger, so they are first filtered to the rows defects reference.
    """
    raw_defects = plant.raw(DEFECTS)
    usage_keys = ["unit_id", "part_id"]
    operations = get_matching_stored_rows(
        raw_defects, plant.raw(OPERATIONS), "operation_id"
    ).select("operation_id", F.col("unit_id").alias("unit_of_operation"), "date_id")
    fitted_parts = plant.raw(USAGE).join(
        raw_defects.select(*usage_keys).distinct(), usage_keys, "left_semi"
    )
    fitted_parts = fitted_parts.select(*usage_keys, F.lit(True).alias("is_fitted"))
    defects = plant.distinct(DEFECTS, "operation_id", *usage_keys, "detected_date_id")
    for lookup_df, join_keys in (
        (operations, ["operation_id"]),
        (fitted_parts, usage_keys),
    ):
        defects = lookup(
            defects,
            lookup_df.distinct(),
            join_keys,
            row_id="defect_id",
            sample_from=raw_defects,
        )
    has_usage_keys = F.col("unit_id").isNotNull() & F.col("part_id").isNotNull()
    return defects.select(
        "defect_id",
        (F.col("unit_id") == F.col("unit_of_operation")).alias("defect_unit"),
        (F.col("detected_date_id") >= F.col("date_id")).alias("defect_date"),
        F.when(has_usage_keys, F.col("is_fitted").isNotNull()).alias("defect_part"),
    )
