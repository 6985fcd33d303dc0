"""Dashboard CSV export and the end-to-end pipeline that builds its data."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.frames import create_local_dataframe, union_all
from taktline.functions.parallel import run_concurrently
from taktline.operators import defects, suppliers, tallies
from taktline.operators.finalized import FINALIZED_UNITS, finalized_units
from taktline.operators.views import VIEW_NAMES, build_reporting_views
from taktline.plans.costing import build_cost_reports, unit_finalize
from taktline.plans.line import build_labor_reports, build_oee_reports
from taktline.plans.quality import build_defect_reports
from taktline.plans.risk import defect_risk_training
from taktline.plans.warehouse import warehouse_load
from taktline.settings import DEFAULTS, Settings
from taktline.sources.csv_tables import read_csv, write_csv
from taktline.sources.folders import HadoopPath, materialize_together
from taktline.sources.plant import Plant
from taktline.sources.workspace import Report, Workspace

DASHBOARD_REPORTS = (
    "labor_time_station_summary",
    "cost_by_model_trim",
    "cost_monthly_trend",
    "defect_pareto_by_part",
    "defect_trend_monthly",
    "oee_line_monthly",
    "defect_feature_importance",
    "high_risk_combinations",
)
# Column names and types that each exported report contributes to the monthly overview.
_OVERVIEW_SCHEMAS = {
    "cost_monthly_trend": {"n_units": "long", "total_spend": "double"},
    "defect_trend_monthly": {"n_defects": "long", "defect_rate_pct": "double"},
    "oee_line_monthly": {"avg_oee": "double"},
}
_OPERATION_TOTALS_TABLE = "operation_total"

_log = logging.getLogger(__name__)


def bi_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the five views and the dashboard reports as CSV, and return a manifest.

    The labor, cost, defect and OEE reports are regenerated. The two model reports are exported
    if ``defect_risk_training`` has written them to ``output``, and are skipped otherwise.
    """
    plant = Plant(spark, source, settings)
    workspace = Workspace(spark, output)
    finalized, totals = materialize_together(
        finalized_units(plant), tallies.summary(plant)
    )
    views = build_reporting_views(plant, finalized, totals)
    reports = _build_all_reports(
        plant, views, finalized, totals, *_compute_defects_by_part(plant, views)
    )
    workspace.save_reports(
        *[report for report in reports if report.name in DASHBOARD_REPORTS]
    )
    return export_datasets(workspace, views)


def export_datasets(workspace: Workspace, views: Mapping[str, DataFrame]) -> DataFrame:
    """Export the given views and any saved dashboard reports, and return the manifest."""
    spark = workspace.spark

    def export_dataset(name: str, kind: str, df: DataFrame) -> tuple:
        path = (workspace.export / name).path
        write_csv(df, path, split=kind == "view")
        return name, kind, "exported", read_csv(spark, path, df.schema).count()

    def copy_report(name: str) -> tuple:
        report_dir = workspace.reports / name
        if not (report_dir / "_SUCCESS").exists():
            return name, "report", "skipped", None
        # A report is a single file read and written by one task, so row order is preserved.
        return export_dataset(name, "report", read_csv(spark, report_dir.path))

    export_tasks = [
        partial(export_dataset, name, "view", df) for name, df in views.items()
    ]
    export_tasks += [partial(copy_report, name) for name in DASHBOARD_REPORTS]
    schema = "dataset string, kind string, status string, n_rows long"
    manifest = create_local_dataframe(
        spark, run_concurrently(spark, export_tasks), schema
    )
    workspace.save_reports(
        Report("export_manifest", manifest, [F.desc("kind"), "dataset"])
    )
    return manifest


def full_rebuild(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    *,
    strict: bool = False,
    train_models: bool = False,
) -> DataFrame:
    """Run the full pipeline from raw tables to dashboard files, resuming an interrupted run.

    The stages are load, finalize, views, reports, optionally models, and export. Stages after the
    load read only the warehouse, so rejected rows are excluded downstream. Returns cars, spend,
    defects and OEE per month, as read from the exported files.
    """
    workspace = Workspace(spark, output)
    output = workspace.root.path
    warehouse_path = workspace.warehouse.path
    warehouse_plant = Plant(spark, warehouse_path, settings)
    stages = {
        "load": partial(warehouse_load, spark, source, output, settings, strict=strict),
        "finalize": partial(unit_finalize, spark, warehouse_path, output, settings),
        "views": partial(_write_views, warehouse_plant, workspace),
        "reports": partial(_write_reports, warehouse_plant, workspace),
    }
    if train_models:
        stages["models"] = partial(
            defect_risk_training, spark, warehouse_path, output, settings
        )
    stages["export"] = lambda: export_datasets(workspace, _register_views(workspace))
    _run_stages(stages, workspace.progress / "rebuild", (str(source), settings, strict))
    return _build_monthly_overview(workspace)


def _run_stages(
    stages: Mapping[str, Callable], runs_root: HadoopPath, parameters: tuple
) -> None:
    """Run the stages in order, writing a completion marker after each.

    The latest run is resumed if it is incomplete and has the same parameters. A stage without a
    marker is rerun from the start. This is idempotent because every stage overwrites its output.
    """
    suffix = "-" + hashlib.sha256(repr(parameters).encode()).hexdigest()[:12]
    latest_run = max(runs_root.numbered_children(), default="")
    can_resume = (
        latest_run.endswith(suffix)
        and not (runs_root / latest_run / list(stages)[-1]).exists()
    )
    run_dir = runs_root / latest_run if can_resume else runs_root.next_numbered(suffix)
    run_dir.make_folder()
    for name, stage in stages.items():
        if (run_dir / name).exists():
            _log.info("stage %s is already finished", name)
            continue
        _log.info("stage %s starts", name)
        stage()
        (run_dir / name).write_text()


def _write_views(plant: Plant, workspace: Workspace) -> None:
    totals = workspace.table(_OPERATION_TOTALS_TABLE).replace(tallies.summary(plant))
    views = build_reporting_views(
        plant, workspace.table(FINALIZED_UNITS).read(), totals
    )
    write_tasks = [
        partial(workspace.table(name).replace, df) for name, df in views.items()
    ]
    run_concurrently(plant.spark, write_tasks)


def _register_views(workspace: Workspace) -> dict[str, DataFrame]:
    """Register the materialized views as session temp views, and return them."""
    views = {name: workspace.table(name).read() for name in VIEW_NAMES}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def _write_reports(plant: Plant, workspace: Workspace) -> None:
    finalized = workspace.table(FINALIZED_UNITS).read()
    totals = workspace.table(_OPERATION_TOTALS_TABLE).read()
    views = _register_views(workspace)
    defects_by_part = materialize_together(*_compute_defects_by_part(plant, views))
    workspace.save_reports(
        *_build_all_reports(plant, views, finalized, totals, *defects_by_part)
    )


def _compute_defects_by_part(
    plant: Plant, views: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the Pareto ranking and defect rates by part, each shared by several reports."""
    return defects.pareto(
        views["vw_defect_pareto"]
    ), suppliers.compute_part_defect_rates(plant)


def _build_all_reports(
    plant: Plant,
    views: Mapping[str, DataFrame],
    finalized: DataFrame,
    totals: DataFrame,
    part_pareto: DataFrame,
    defect_rates: DataFrame,
) -> list[Report]:
    return [
        *build_labor_reports(plant, totals),
        *build_cost_reports(views["vw_cost_breakdown"], finalized),
        *build_defect_reports(
            part_pareto, defects.monthly_trend(plant, totals), defect_rates
        ),
        *build_oee_reports(views["vw_oee_daily"]),
    ]


def _build_monthly_overview(workspace: Workspace) -> DataFrame:
    def read_metrics(report: str, schema: Mapping[str, str]) -> DataFrame:
        raw_df = read_csv(workspace.spark, (workspace.export / report).path)
        schema = {"year": "int", "month": "int", **schema}
        return raw_df.select(
            *[F.col(name).cast(data_type) for name, data_type in schema.items()]
        )

    metrics = union_all(
        read_metrics(report, schema) for report, schema in _OVERVIEW_SCHEMAS.items()
    )
    aggregations = [
        F.max(name).alias(name)
        for schema in _OVERVIEW_SCHEMAS.values()
        for name in schema
    ]
    return metrics.groupBy("year", "month").agg(*aggregations).orderBy("year", "month")
