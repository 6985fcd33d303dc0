"""Defect analysis: trends, rework costs and breakdowns by station, part and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.operators import defects, repairs, suppliers, tallies
from taktline.settings import DEFAULTS, Settings
from taktline.sources.folders import materialize_together
from taktline.sources.plant import Plant
from taktline.sources.workspace import Report, Workspace

_TOP_PARTS_LIMIT = 8


def vw_defect_pareto(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """View: defects enriched with date, station, part and supplier."""
    return defects.enrich_defects(Plant(spark, source, settings))


def build_defect_reports(
    pareto: DataFrame, trend: DataFrame, rates: DataFrame
) -> list[Report]:
    """Build defect reports from the Pareto ranking, trend and part rates, primary report first."""
    pareto_order = defects.pareto_order()
    reliability_order = [F.asc_nulls_last("reliability_score"), "part_id"]
    top_parts = pareto.orderBy(*pareto_order).limit(_TOP_PARTS_LIMIT)
    return [
        Report("defect_pareto_by_part", pareto, pareto_order),
        Report("defect_pareto_headline", defects.pareto_summary(pareto)),
        Report("defect_leading_parts", top_parts, pareto_order),
        Report("defect_trend_monthly", trend, ["year", "month"]),
        Report("defect_rate_by_supplier", rates, reliability_order),
        Report(
            "defect_driver_correlation",
            suppliers.compute_defect_rate_correlations(rates),
            ["driver"],
        ),
    ]


def defect_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the defect reports; return the Pareto ranking of parts by defect count."""
    plant = Plant(spark, source, settings)
    report_inputs = (
        defects.pareto(defects.enrich_defects(plant)),
        defects.monthly_trend(plant, tallies.build_operation_tallies(plant)),
        suppliers.compute_part_defect_rates(plant),
    )
    reports = build_defect_reports(*materialize_together(*report_inputs))
    return Workspace(spark, output).save_reports(*reports)[0]


def defect_pareto_headline(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the parts that account for up to 80% of part defects, and the total parts ranked."""
    return defects.pareto_summary(
        defects.pareto(vw_defect_pareto(spark, source, settings))
    )


def top_defect_parts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five parts with the most defects."""
    return defects.top_parts(Plant(spark, source, settings))


def defect_trend_monthly(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly defect counts, rework cost and defects per 100 operations."""
    plant = Plant(spark, source, settings)
    return defects.monthly_trend(plant, tallies.build_operation_tallies(plant)).orderBy(
        "year", "month"
    )


def defect_severity_trend(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count defects per month and severity."""
    trend = defects.severity_trend(Plant(spark, source, settings))
    return trend.orderBy("year", "month", "severity")


def rolled_throughput_yield(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly rolled throughput yield by compounding station yields along the line."""
    return defects.rolled_yield(Plant(spark, source, settings))


def defect_severity_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each defect's expected type and severity distribution from its station and part."""
    return repairs.severity_probabilities(Plant(spark, source, settings))


def defect_resolution_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the actual and expected distributions of defect resolutions by severity."""
    return repairs.resolution_mix(Plant(spark, source, settings))


def rework_costing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each defect's standard rework cost and compare it with the recorded cost."""
    defect_costs = repairs.standard_costs(Plant(spark, source, settings))
    return Workspace(spark, output).table("costed_defect").replace(defect_costs)


def defect_rate_by_supplier(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each part's defects per 1,000 installations and its supplier's reliability score."""
    return suppliers.compute_part_defect_rates(Plant(spark, source, settings))


def defect_driver_correlation(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate part defect rates with supplier reliability and part complexity."""
    return suppliers.compute_defect_rate_correlations(
        defect_rate_by_supplier(spark, source, settings)
    )


def supplier_scorecard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score suppliers on actual deliveries: spend, second-source deliveries and defects."""
    return suppliers.build_scorecard(Plant(spark, source, settings))


def supplier_reach_approx(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct unit counts per supplier and per part to assess the scope of a recall."""
    return suppliers.estimate_reach(Plant(spark, source, settings))


def defect_containment(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count other units with the same part and supplier in each critical defect's date window."""
    return suppliers.compute_containment(Plant(spark, source, settings))
