"""Rule-based scoring of the probability that an operation causes a defect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import clip, map_values
from taktline.functions.exact import scaled, from_scaled
from taktline.functions.frames import global_window
from taktline.functions.joins import broadcast_if_small
from taktline.operators.context import enrich_operations
from taktline.operators.repairs import normalize_complexity
from taktline.settings import RiskRuleSettings
from taktline.sources.plant import Plant
from taktline.sources.schema import DOWNTIME

_SCORE_DECIMAL_PLACES = 12


def risk_multiplier(rule: RiskRuleSettings) -> Column:
    """Return an enriched operation's base rate multiplier, or null if skill or shift is missing.

    The two part factors apply together, and only where the supplier's reliability is known.
    """
    return _work_factor(rule) * _station_factor(rule) * _part_factor(rule)


def score_operations(plant: Plant, *, labeled: bool = False) -> DataFrame:
    """Return enriched operations with the rule-based defect probability as ``risk_score``."""
    rule = plant.settings.risk_rule
    score = clip(rule.base_rate * risk_multiplier(rule), 0.0, rule.max_probability)
    return enrich_operations(plant, labeled=labeled).withColumn("risk_score", score)


def round_score(score: Column | str = "risk_score") -> Column:
    """Round a score to remove floating-point noise, so that equal products compare as equal."""
    return from_scaled(scaled(score, _SCORE_DECIMAL_PLACES), _SCORE_DECIMAL_PLACES)


def prefilter_operations_by_risk(plant: Plant, threshold: float) -> DataFrame:
    """Keep operations that would score at least ``threshold`` with their station's riskiest part.

    The car only determines which part is installed, so master data is enough to prune the rest.
    """
    rule = plant.settings.risk_rule
    operations_df = plant.operations
    workers_df = plant.workers.select(
        F.col("worker_id").alias("known_worker_id"), "skill_level"
    )
    station_factor, part_factor = (
        F.coalesce(name, F.lit(1.0)) for name in ("station_factor", "part_factor")
    )
    # Multiply in the same order as the score, so rounding cannot push the bound below the score.
    upper_bound = F.abs(
        rule.base_rate * (_work_factor(rule) * station_factor * part_factor)
    )
    is_candidate = (
        round_score(clip(upper_bound, 0.0, rule.max_probability)) >= threshold
    )
    return (
        operations_df.join(_compute_max_station_factors(plant), "station_id", "left")
        .join(
            workers_df,
            (F.col("worker_id") == F.col("known_worker_id")) & is_candidate,
            "left_semi",
        )
        .select(*operations_df.columns)
    )


def compute_worker_excess_defects(plant: Plant) -> DataFrame:
    """Compare each worker's defective operation count with the count expected under the rule.

    Scores are scaled to the line's observed total, so a ratio above 1 is not explained by the
    worker's skill, shifts, downtime or parts.
    """
    worker_totals_df = (
        score_operations(plant, labeled=True)
        .dropna(subset="risk_score")
        .groupBy("worker_id")
        .agg(
            F.count("*").alias("n_operations"),
            F.sum("defect_occurred").alias("n_defective"),
            F.sum("risk_score").alias("score"),
        )
    )
    total_defective, total_score = (
        F.sum(name).over(global_window()) for name in ("n_defective", "score")
    )
    expected = F.col("score") * F.try_divide(total_defective, total_score)
    return (
        worker_totals_df.withColumn("expected_defective", expected)
        .withColumn("excess_ratio", F.try_divide("n_defective", "expected_defective"))
        .drop("score")
    )


def _work_factor(rule: RiskRuleSettings) -> Column:
    return (
        map_values("skill_level", rule.skill_factors)
        * map_values("shift_name", rule.shift_factors)
        * F.when(F.col(DOWNTIME) > 0, rule.downtime_factor).otherwise(1.0)
    )


def _station_factor(rule: RiskRuleSettings) -> Column:
    is_quality_check = F.col("station_type") == "Quality Check"
    return F.when(is_quality_check, rule.quality_check_factor).otherwise(1.0)


def _part_factor(rule: RiskRuleSettings) -> Column:
    supplier_factor = (
        1 + rule.reliability_scale * (100 - F.col("reliability_score")) / 100
    )
    complexity_factor = 1 + rule.complexity_scale * normalize_complexity(
        "part_complexity_score"
    )
    return F.coalesce(supplier_factor * complexity_factor, F.lit(1.0))


def _compute_max_station_factors(plant: Plant) -> DataFrame:
    """Return the maximum absolute station factor and part factor for each station.

    The part factor is at least 1, to cover operations with no part.
    """
    rule = plant.settings.risk_rule
    categories = plant.settings.line.part_categories
    parts_df = plant.parts.withColumnRenamed(
        "complexity_score", "part_complexity_score"
    )
    max_factors_df = (
        plant.stations.withColumn(
            "part_category", map_values("station_type", categories)
        )
        .join(parts_df, "part_category", "left")
        .join(
            plant.suppliers,
            F.col("primary_supplier_id") == F.col("supplier_id"),
            "left",
        )
        .groupBy("station_id")
        .agg(
            F.max(F.abs(_station_factor(rule))).alias("station_factor"),
            F.greatest(F.max(F.abs(_part_factor(rule))), F.lit(1.0)).alias(
                "part_factor"
            ),
        )
    )
    return broadcast_if_small(max_factors_df, bounded_by=plant.stations)
