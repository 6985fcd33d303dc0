"""Expected severity, resolution and rework cost of detected defects."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import map_values, or_zero
from taktline.functions.exact import (
    FACTOR_SCALE,
    divide_and_round,
    scaled,
    to_scaled_factor,
    from_scaled,
    to_wide_decimal,
)
from taktline.functions.frames import aggregate_to_rows
from taktline.sources.plant import Plant
from taktline.sources.schema import VALUE_RANGES


def normalize_complexity(score_column: str) -> Column:
    """Min-max scale a complexity score from 0 (simplest) to 1 (most complex)."""
    min_score, max_score = VALUE_RANGES["complexity_score"]
    return (F.col(score_column).cast("double") - min_score) / (max_score - min_score)


def severity_probabilities(plant: Plant) -> DataFrame:
    """Estimate each defect's type and severity probabilities from its station and part.

    Complex parts and functional defects shift weight from minor to the higher severities.
    """
    quality = plant.settings.quality
    base_weights = quality.severity_weights
    major_share = quality.major_share_of_shift
    complexity_shift = or_zero(
        quality.complexity_shift * normalize_complexity("complexity_score")
    )
    functional_shift = or_zero(
        F.when(F.col("expected_type") == "functional", quality.functional_shift)
    )
    weights = {
        "minor": F.greatest(
            base_weights["minor"] - complexity_shift - functional_shift,
            F.lit(quality.min_minor_weight),
        ),
        "major": base_weights["major"] + major_share * complexity_shift,
        "critical": base_weights["critical"]
        + (1 - major_share) * complexity_shift
        + functional_shift,
    }
    total_weight = sum(F.col(severity) for severity in weights)
    probabilities = [
        F.try_divide(severity, total_weight).alias(f"p_{severity}")
        for severity in weights
    ]
    return (
        plant.defects.join(plant.stations, "station_id", "left")
        .join(plant.parts, "part_id", "left")
        .withColumn("expected_type", map_values("station_type", quality.defect_types))
        .withColumns(weights)
        .select("defect_id", "expected_type", *probabilities)
    )


def resolution_mix(plant: Plant) -> DataFrame:
    """Compare expected and actual defect counts for each severity and resolution."""
    rows = []
    for severity, probabilities in plant.settings.quality.resolution_mix.items():
        has_severity = F.col("severity") == severity
        n_severity = F.count_if(has_severity)
        for resolution, probability in probabilities.items():
            n_resolved = F.count_if(has_severity & (F.col("resolution") == resolution))
            rows.append(
                {
                    "severity": severity,
                    "resolution": resolution,
                    "probability": float(probability),
                    "n_severity": n_severity,
                    "expected_defects": n_severity * float(probability),
                    "actual_defects": n_resolved,
                }
            )
    return aggregate_to_rows(plant.defects, rows)


def standard_costs(plant: Plant) -> DataFrame:
    """Compute each defect's standard rework cost and the cost gap (booked minus standard).

    The resolution determines what share of the part cost and of the repair labor is charged.
    Labor is costed at the mean wage of all workers, excluding labor burden.
    """
    costing = plant.settings.costing
    wage_sum, n_wages = plant.workers.agg(
        or_zero(F.sum(scaled("hourly_wage"))), F.count("hourly_wage")
    ).first()
    # Express both costs in cents times this factor, so that the labor cost stays an integer.
    scale_factor = 100 * 60 * n_wages
    part_cost = (
        to_wide_decimal(or_zero(scaled("unit_cost")))
        * scale_factor
        * _share_by_resolution(costing.repair_part_shares)
    )
    labor_cost = (
        to_wide_decimal(scaled("rework_time_minutes"))
        * wage_sum
        * _share_by_resolution(costing.repair_labor_shares)
    )
    cost_cents = divide_and_round(
        part_cost + labor_cost,
        to_wide_decimal(scale_factor * FACTOR_SCALE),
        half_even=True,
    )
    return (
        plant.defects.join(plant.parts, "part_id", "left")
        .withColumn("cents", cost_cents)
        .select(
            "defect_id",
            from_scaled("cents").alias("standard_rework_cost"),
            from_scaled(scaled("rework_cost") - F.col("cents")).alias("cost_gap"),
        )
    )


def _share_by_resolution(shares: Mapping[str, float]) -> Column:
    scaled_shares = {
        resolution: to_scaled_factor(share) for resolution, share in shares.items()
    }
    return map_values("resolution", scaled_shares)
