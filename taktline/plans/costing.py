"""Queries and jobs for unit finalization and cost reporting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline.functions.parallel import run_concurrently
from taktline.operators import audits, costs, margins, units
from taktline.operators.finalized import (
    FINALIZED_UNITS,
    get_input_versions,
    finalized_units,
    publish,
)
from taktline.operators.loading import ConstraintViolation
from taktline.settings import DEFAULTS, Settings
from taktline.sources.folders import HadoopPath, materialize
from taktline.sources.plant import Plant
from taktline.sources.schema import MEASURES
from taktline.sources.tables import WriteMode
from taktline.sources.workspace import Report, Workspace

UNFINISHED_UNITS_TABLE = "unfinished_unit"


def unit_labor_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum labor hours, cycle time and labor cost for each unit with operations."""
    return units.labor_rollup(Plant(spark, source, settings)).drop(
        units.EXACT_LABOR_COLUMN
    )


def unit_material_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum material cost for each unit with material usage."""
    return units.material_rollup(Plant(spark, source, settings))


def unit_qc_rollup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum rework cost and derive the QC status for each unit with defects."""
    return units.quality_rollup(Plant(spark, source, settings))


def unit_finalize(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll operations, material and defects up to each car: hours, costs, end date and status.

    The new table replaces the earlier one only once it is complete. Cars that are not final are
    kept out of the views and listed in a table of their own, with what they lack. Once a
    warehouse is finalized into itself, its views read this table until one of its inputs changes.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    table = workspace.table(FINALIZED_UNITS, "unit_id")
    is_in_place = (
        HadoopPath(spark, str(source)).qualified() == workspace.warehouse.qualified()
    )
    publish(
        table,
        units.finalize(plant),
        WriteMode.REPLACE,
        get_input_versions(plant) if is_in_place else {},
    )
    finalized = table.read()
    status_report = Report(
        "unit_qc_status", units.count_by_qc_status(finalized), ["final_qc_status"]
    )
    run_concurrently(
        spark,
        [
            partial(
                workspace.table(UNFINISHED_UNITS_TABLE).replace,
                units.get_unfinished_cars(finalized),
            ),
            partial(workspace.save_reports, status_report),
        ],
    )
    return finalized.select(
        "unit_id", "production_end_date_id", *MEASURES, "final_qc_status", "is_final"
    )


def check_finalized_units(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    *,
    strict: bool = False,
) -> DataFrame:
    """List every finalized car whose hours, costs or end date are missing or negative.

    If ``strict`` is set, any violation raises :class:`ConstraintViolation`.
    """
    violations = audits.find_unit_violations(
        finalized_units(Plant(spark, source, settings))
    )
    if strict and (n_violations := violations.count()):
        raise ConstraintViolation(
            f"finalized cars break the rules in {n_violations} places"
        )
    return violations


def vw_unit_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one denormalized row per finished car, with model, options, dates, costs and status."""
    return _load_finished_cars(Plant(spark, source, settings)).drop(
        units.EXACT_LABOR_COLUMN
    )


def vw_cost_breakdown(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return finished car counts and mean costs per model, trim, color and start month."""
    return costs.cost_breakdown(_load_finished_cars(Plant(spark, source, settings)))


def build_cost_reports(breakdown: DataFrame, finalized: DataFrame) -> list[Report]:
    """Build the cost reports, with the main report first."""
    sort_columns = ["model_name", "avg_total_cost", "trim_name"]
    return [
        Report("cost_by_model_trim", costs.mean_costs_by_trim(breakdown), sort_columns),
        Report("cost_monthly_trend", costs.monthly_trend(breakdown), ["year", "month"]),
        Report("cost_component_split", costs.cost_component_shares(finalized)),
    ]


def cost_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cost reports and return the mean costs per model and trim.

    Each result is an unweighted average of the means per month and color.
    """
    plant = Plant(spark, source, settings)
    finalized = materialize(finalized_units(plant))
    reports = build_cost_reports(
        costs.cost_breakdown(units.get_finished_cars(plant, finalized)), finalized
    )
    return Workspace(spark, output).save_reports(*reports)[0]


def cost_variance_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report the variances between actual and planned cost per model and month.

    Planned material, price and quantity variances, standard labor, time variance and rework
    sum to the actual cost, apart from rounding differences.
    """
    plant = Plant(spark, source, settings)
    variances = margins.cost_variances(plant, finalized_units(plant))
    report = Report("cost_variance", variances, margins.MODEL_MONTH_KEY)
    return Workspace(spark, output).save_reports(report)[0]


def cost_by_model_trim_weighted(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return car counts and mean costs per model and trim, weighting each car equally."""
    return costs.weighted_mean_costs_by_trim(
        _load_finished_cars(Plant(spark, source, settings))
    )


def cost_monthly_trend(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of cars built, mean costs and total spend per month."""
    return costs.monthly_trend(vw_cost_breakdown(spark, source, settings)).orderBy(
        "year", "month"
    )


def cost_matrix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the mean cost per car, with models as rows and trim levels as columns."""
    return costs.pivot_costs_by_trim(
        _load_finished_cars(Plant(spark, source, settings)), settings.product
    )


def cost_component_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the total cost of all final cars into material, labor and rework."""
    return costs.cost_component_shares(finalized_units(Plant(spark, source, settings)))


def unit_cost_profile(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact count, mean, standard deviation, min, max and quartiles of cost per car."""
    return costs.cost_distribution(finalized_units(Plant(spark, source, settings)))


def first_pass_yield(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and share of finished cars that pass first time, need rework or fail."""
    return units.compute_qc_status_shares(
        _load_finished_cars(Plant(spark, source, settings))
    )


def qc_status_distribution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all released cars, finished or not, by QC status."""
    return units.count_by_qc_status(finalized_units(Plant(spark, source, settings)))


def _load_finished_cars(plant: Plant) -> DataFrame:
    return units.get_finished_cars(plant, finalized_units(plant))
