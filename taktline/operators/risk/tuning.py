"""Calibrate the risk rule's base rate to a target yield and fit its factors to observed defects."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.columns import or_zero
from taktline.functions.frames import create_local_dataframe
from taktline.operators.context import (
    label_operations,
    enrich_operations,
    with_workplace,
)
from taktline.operators.risk.features import LABEL_COLUMN, had_downtime
from taktline.operators.risk.rule import risk_multiplier
from taktline.sources.folders import materialize
from taktline.sources.plant import Plant

FACTOR_COLUMNS = ("skill_level", "shift_name", "station_type", "downtime_occurred")
# Master data bounds the cardinality of these factors, whereas shift is free text from a fact table.
_WORKPLACE_FACTOR_COLUMNS = ("skill_level", "station_type", "downtime_occurred")

_TOLERANCE = 1e-8
_MAX_ITERATIONS = 1_000
# Maximum change in the logarithm of a multiplier per iteration.
_MAX_STEP = 1.0


def calibrate_base_rate(plant: Plant) -> DataFrame:
    """Find the smallest base rate at which the expected first-pass yield falls to each target.

    The expected yield is the probability that no operation fails, averaged over known cars. It is
    convex and decreasing in the rate, so Newton's method converges from 0 without overshooting.
    Each iteration evaluates all targets in a single scan of a table with one row per car.
    """
    rule = plant.settings.risk_rule
    profiles_df = materialize(_build_risk_profiles(plant))
    n_units = profiles_df.count()
    solved_rates: dict[float, float] = {}
    rates = {target: 0.0 for target in rule.target_yields if n_units}
    while rates:
        yields_and_slopes = _compute_yields_and_slopes(
            profiles_df, list(rates.values()), rule.max_probability
        )
        pending_rates = {}
        for (target, rate), (expected_yield, slope) in zip(
            rates.items(), yields_and_slopes, strict=True
        ):
            if expected_yield <= target:
                solved_rates[target] = rate
            elif (
                slope < 0
                and (next_rate := rate + (target - expected_yield) / slope) <= 1
            ):
                (
                    solved_rates
                    if next_rate - rate <= _TOLERANCE * next_rate
                    else pending_rates
                )[target] = next_rate
        rates = pending_rates
    rows = [
        (float(target), n_units, solved_rates.get(target))
        for target in rule.target_yields
    ]
    return create_local_dataframe(
        plant.spark, rows, "target_yield double, n_units long, base_rate double"
    )


def _build_risk_profiles(plant: Plant) -> DataFrame:
    """Count operations by risk multiplier for each known car.

    Master data bounds the number of distinct multipliers, however many operations a car has.
    """
    return (
        enrich_operations(plant, known_cars_only=True)
        .withColumn("multiplier", risk_multiplier(plant.settings.risk_rule))
        .dropna(subset="multiplier")
        .groupBy("unit_id", F.greatest("multiplier", F.lit(0.0)).alias("multiplier"))
        .agg(F.count("*").alias("times"))
        .groupBy("unit_id")
        .agg(F.collect_list(F.struct("multiplier", "times")).alias("profile"))
    )


def _compute_yields_and_slopes(
    profiles_df: DataFrame, rates: Sequence[float], max_risk: float
) -> list[tuple]:
    """Compute the expected yield and its derivative at each base rate."""
    n_operations = F.col("times")
    multiplier = F.col("multiplier")
    per_car_aggs, overall_aggs = [], []
    for index, rate in enumerate(rates):
        risk = F.least(multiplier * rate, F.lit(max_risk))
        pass_prob = F.exp(F.sum(n_operations * F.log1p(-risk)))
        slope = pass_prob * F.sum(
            F.when(risk < max_risk, -n_operations * multiplier / (1 - risk)).otherwise(
                0.0
            )
        )
        per_car_aggs += [
            pass_prob.alias(f"chance{index}"),
            slope.alias(f"slope{index}"),
        ]
        overall_aggs.append(F.struct(F.avg(f"chance{index}"), F.avg(f"slope{index}")))
    # A car's entries are exploded from one row, so they are aggregated map-side before the shuffle.
    exploded_df = profiles_df.select("unit_id", F.inline("profile"))
    return list(
        exploded_df.groupBy("unit_id").agg(*per_car_aggs).agg(*overall_aggs).first()
    )


@dataclass(frozen=True)
class FactorFit:
    """A multiplicative model of observed defects: a base rate and a multiplier per factor level."""

    # One row per combination of levels, with its operation count, defective count and fitted rate.
    cells: DataFrame
    base_rate: float
    # One row per factor and level. Each factor's multipliers average to 1 over all operations.
    multipliers: DataFrame
    converged: bool


def fit_factors(plant: Plant) -> FactorFit:
    """Estimate multipliers so that fitted and observed defect counts match for every level.

    The cells stay in Spark. Given the other multipliers, each shift multiplier has a closed-form
    solution, so Newton's method only solves for the workplace multipliers, using per-workplace
    totals.
    """
    counts_df = materialize(
        with_workplace(label_operations(plant), plant)
        .withColumn("downtime_occurred", had_downtime())
        .dropna(subset=FACTOR_COLUMNS)
        .groupBy(*FACTOR_COLUMNS)
        .agg(
            F.count("*").alias("n_operations"), F.sum(LABEL_COLUMN).alias("n_defective")
        )
    )
    workplaces = sorted(
        counts_df.groupBy(*_WORKPLACE_FACTOR_COLUMNS)
        .sum("n_operations", "n_defective")
        .collect()
    )
    workplace_index_df = create_local_dataframe(
        plant.spark,
        [(*row[:3], index) for index, row in enumerate(workplaces)],
        "skill_level string, station_type string, downtime_occurred int, place int",
    )
    cells_df = counts_df.join(workplace_index_df, list(_WORKPLACE_FACTOR_COLUMNS))
    levels = sorted(
        {(name, row[name]) for row in workplaces for name in _WORKPLACE_FACTOR_COLUMNS}
    )
    design = np.array(
        [[row[name] == level for name, level in levels] for row in workplaces], bool
    )
    design = design.reshape(len(workplaces), len(levels))
    n_operations, n_defective = (
        np.array([row[index] for row in workplaces], float) for index in (3, 4)
    )
    multipliers, converged = _fit_workplace_factors(
        cells_df, design, n_defective @ design
    )

    cells_df = _with_fitted_rates(cells_df, design, multipliers)
    shift_mean = F.try_divide(
        F.sum(F.col("n_operations") * F.col("shift")), F.sum("n_operations")
    )
    means = dict.fromkeys(_WORKPLACE_FACTOR_COLUMNS, 0.0) | {
        "shift_name": cells_df.agg(shift_mean).first()[0] or 0.0
    }
    for (name, _), contribution in zip(
        levels, multipliers * (n_operations @ design) / max(n_operations.sum(), 1)
    ):
        means[name] += float(contribution)
    workplace_multipliers = [
        (name, str(level), float(multiplier) / (means[name] or 1))
        for (name, level), multiplier in zip(levels, multipliers, strict=True)
    ]
    shift_multipliers_df = cells_df.groupBy(F.lit("shift_name"), "shift_name").agg(
        F.max("shift") / (means["shift_name"] or 1)
    )
    schema = "factor string, level string, multiplier double"
    return FactorFit(
        cells_df.select(*counts_df.columns, "fitted_rate"),
        math.prod(means.values()),
        create_local_dataframe(plant.spark, workplace_multipliers, schema).union(
            shift_multipliers_df
        ),
        converged,
    )


def _fit_workplace_factors(
    cells_df: DataFrame, design: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the multiplier for each level in the design matrix, and whether the fit converged.

    Each iteration runs one Spark job.
    """
    multipliers = (observed > 0).astype(float)
    fitted_defects = F.col("n_operations") * F.col("fitted_rate")
    for _ in range(_MAX_ITERATIONS):
        # Hessian cross terms: workplaces are coupled because they share a shift's observed defects.
        shift_defects = _over_shift_window(
            F.collect_list(F.struct(F.col("place").alias("other"), fitted_defects))
        )
        cross_terms_df = (
            _with_fitted_rates(cells_df, design, multipliers)
            .filter(F.col("fitted_rate") > 0)
            .withColumns(
                {
                    "shares": shift_defects,
                    "own": fitted_defects / _over_shift_window(F.sum(fitted_defects)),
                }
            )
            .select("place", "own", F.inline("shares").alias("other", "theirs"))
            .groupBy("place", "other")
            .agg(F.sum(F.col("own") * F.col("theirs")))
        )
        cross_terms = np.zeros((len(design), len(design)))
        for i, j, total in cross_terms_df.collect():
            cross_terms[i, j] = total
        fitted = cross_terms.sum(axis=1)
        if np.allclose(fitted @ design, observed, rtol=_TOLERANCE, atol=0):
            return multipliers, True
        hessian = design.T @ (np.diag(fitted) - cross_terms) @ design
        step = np.linalg.lstsq(hessian, observed - fitted @ design, rcond=1e-12)[0]
        multipliers *= np.exp(step / max(1, np.abs(step).max() / _MAX_STEP))
    return multipliers, False


def _with_fitted_rates(
    cells_df: DataFrame, design: np.ndarray, multipliers: np.ndarray
) -> DataFrame:
    """Add ``fitted_rate`` and the ``shift`` multiplier that matches each shift's observed defects."""
    products = np.where(design, multipliers, 1).prod(axis=1)
    workplace_factor = F.lit(products.tolist()).cast("array<double>")[F.col("place")]
    exposure = _over_shift_window(F.sum(F.col("n_operations") * workplace_factor))
    shift_factor = or_zero(
        F.try_divide(_over_shift_window(F.sum("n_defective")), exposure)
    )
    return cells_df.withColumn("shift", shift_factor).withColumn(
        "fitted_rate", F.col("shift") * workplace_factor
    )


def _over_shift_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("shift_name"))
