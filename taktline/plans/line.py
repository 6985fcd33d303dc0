"""Line performance: cycle times, downtime, paint changeovers and equipment effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.operators import downtime, labor, oee, routing, tallies
from taktline.settings import DEFAULTS, Settings
from taktline.sources.folders import materialize
from taktline.sources.plant import Plant
from taktline.sources.workspace import Report, Workspace


def surrogate_keys(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign dense, deterministic surrogate keys to all operations, in unit and line order."""
    return routing.assign_operation_keys(Plant(spark, source, settings))


def vw_station_performance(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """View: operations, cycle times and downtime per station and day."""
    plant = Plant(spark, source, settings)
    return labor.aggregate_station_days(plant, tallies.build_operation_tallies(plant))


def build_labor_reports(plant: Plant, tally_summary: DataFrame) -> list[Report]:
    """Build the labor reports from the operation tally summary, with the primary report first."""
    summary = labor.station_summary(labor.aggregate_station_days(plant, tally_summary))
    skill_summary = labor.skill_summary(plant, tally_summary)
    sort_order = [F.desc("variance_pct"), "station_name"]
    return [
        Report("labor_time_station_summary", summary, sort_order),
        Report("labor_time_top_stations", labor.slowest_stations(summary), sort_order),
        Report(
            "labor_time_skill_summary", skill_summary, ["station_type", "skill_level"]
        ),
    ]


def labor_time_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the labor reports; return cycle time variance and bottleneck flags per station."""
    plant = Plant(spark, source, settings)
    reports = build_labor_reports(plant, materialize(tallies.summary(plant)))
    return Workspace(spark, output).save_reports(*reports)[0]


def labor_top_bottlenecks(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five stations that exceed their standard cycle time the most."""
    station_days = vw_station_performance(spark, source, settings)
    return labor.slowest_stations(labor.station_summary(station_days))


def labor_skill_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and standard cycle times by skill level and station type."""
    plant = Plant(spark, source, settings)
    summary = labor.skill_summary(
        plant, tallies.with_worker_skill(tallies.build_operation_tallies(plant), plant)
    )
    return summary.orderBy("station_type", "skill_level")


def skill_adjusted_cycle_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each operation's skill-adjusted expected time and its difference from the actual."""
    return labor.expected_cycle_times(Plant(spark, source, settings))


def cycle_time_quantiles_approx(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate median and tail cycle times per station and month, since averages hide skew."""
    return labor.cycle_time_quantiles(Plant(spark, source, settings))


def downtime_trend(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate line-wide stoppage counts and downtime minutes by month."""
    station_days = vw_station_performance(spark, source, settings)
    return downtime.monthly_trend(station_days).orderBy("year", "month")


def downtime_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each operation's stoppage probability from color changes, skill and shift."""
    return downtime.stoppage_risk(Plant(spark, source, settings))


def color_changeover(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect paint color changes between consecutive units at each station."""
    return downtime.color_sequence(Plant(spark, source, settings)).select(
        "operation_id",
        "station_id",
        "unit_id",
        "color_name",
        "prev_color_name",
        "color_changed",
    )


def paint_changeover_loss(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate paint station changeover losses by color transition."""
    return downtime.changeover_losses(Plant(spark, source, settings))


def vw_oee_daily(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """View: availability, performance, quality and OEE per station and day."""
    plant = Plant(spark, source, settings)
    return oee.compute_daily_oee(plant, tallies.build_operation_tallies(plant))


def build_oee_reports(days: DataFrame) -> list[Report]:
    """Build the OEE reports from daily station OEE, with the primary report first."""
    return [
        Report(
            "oee_station_monthly",
            oee.monthly_station_oee(days),
            ["station_id", "year", "month"],
        ),
        Report("oee_line_monthly", oee.monthly_line_oee(days), ["year", "month"]),
        Report(
            "oee_worst_stations", oee.worst_stations(days), ["avg_oee", "station_name"]
        ),
    ]


def oee_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the OEE reports; return OEE and its three factors per station and month."""
    reports = build_oee_reports(materialize(vw_oee_daily(spark, source, settings)))
    return Workspace(spark, output).save_reports(*reports)[0]


def oee_line_monthly(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute line-wide monthly averages of OEE and its three factors."""
    return oee.monthly_line_oee(vw_oee_daily(spark, source, settings)).orderBy(
        "year", "month"
    )


def oee_worst_stations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five stations with the lowest OEE, along with their OEE factors."""
    return oee.worst_stations(vw_oee_daily(spark, source, settings))


def oee_station_ranking(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all stations by OEE, including the line OEE and the target for comparison."""
    return oee.station_ranking(
        vw_oee_daily(spark, source, settings), settings.line.oee_target
    )


def oee_loss_breakdown(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split lost minutes per station and month into downtime by reason, speed loss and rework."""
    return oee.loss_breakdown(Plant(spark, source, settings))
