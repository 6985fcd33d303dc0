"""Streaming monitor definitions and their transformations.

Late data is never dropped: it updates the affected day, car, window or match when it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import is_true, or_zero
from taktline.functions.exact import exact_sum, scaled, from_scaled
from taktline.functions.frames import global_window, union_all
from taktline.functions.joins import lookup, filter_to_key_range
from taktline.operators import oee, tallies
from taktline.operators.constraints import describe_violations, get_row_rules
from taktline.operators.corrections import get_matching_stored_rows
from taktline.operators.risk.rule import (
    round_score,
    prefilter_operations_by_risk,
    score_operations,
)
from taktline.operators.scope import filter_to_scope
from taktline.operators.screening import build_calendar_rules
from taktline.sources.plant import Plant
from taktline.sources.schema import (
    ACTUAL_CYCLE_TIME,
    DEFECTS,
    DOWNTIME,
    OPERATIONS,
    UNITS,
)
from taktline.sources.tables import REJECTION_REASON
from taktline.streaming.runner import Monitor

_DEFECT_COLUMNS = ("defect_id", "operation_id", "received_at")


def _validate_operations(plant: Plant) -> DataFrame:
    rules = get_row_rules(OPERATIONS) + build_calendar_rules(
        OPERATIONS, plant.settings.calendar
    )
    return plant.operations.withColumn(REJECTION_REASON, describe_violations(rules))


def _aggregate_by_station_day(plant: Plant) -> DataFrame:
    return oee.compute_daily_totals(plant, tallies.build_operation_tallies(plant))


def _build_oee_rows(totals: DataFrame, plant: Plant) -> DataFrame:
    columns = ("station_id", "full_date", "n_ops", "n_defects", *oee.RATIO_COLUMNS)
    return oee.compute_oee_ratios(plant, totals).select(*columns)


def _aggregate_visits_by_car(plant: Plant) -> DataFrame:
    """Aggregate station visits per car, using a set so repeat visits do not grow the state."""
    return (
        plant.operations.dropna(subset="unit_id")
        .join(
            plant.stations.select("station_id", "station_sequence_order"), "station_id"
        )
        .groupBy("unit_id")
        .agg(
            F.count("*").alias("n_operations"),
            F.collect_set(F.struct("station_id", "station_sequence_order")).alias(
                "visited"
            ),
            F.max("station_sequence_order").alias("furthest_sequence"),
            or_zero(exact_sum(F.col(ACTUAL_CYCLE_TIME) + F.col(DOWNTIME))).alias(
                "elapsed_minutes"
            ),
        )
    )


def _build_progress_rows(cars: DataFrame, plant: Plant) -> DataFrame:
    station_positions = plant.stations.select(
        F.col("station_sequence_order").alias("furthest_sequence"),
        (F.rank().over(global_window("station_sequence_order")) - 1).alias("n_earlier"),
        F.count("*").over(global_window()).alias("n_on_line"),
    ).distinct()
    visited_earlier = F.filter(
        "visited",
        lambda station: station.station_sequence_order < F.col("furthest_sequence"),
    )
    return cars.join(station_positions, "furthest_sequence").select(
        "unit_id",
        "n_operations",
        F.size("visited").alias("n_stations"),
        "furthest_sequence",
        (F.col("n_earlier") - F.size(visited_earlier)).alias("n_skipped"),
        "elapsed_minutes",
        (F.size("visited") == F.col("n_on_line")).alias("is_complete"),
    )


def _aggregate_sliding_windows(plant: Plant) -> DataFrame:
    first_window_start = F.date_sub(
        "full_date", plant.settings.monitoring.period_days - 1
    )
    downtime, run_time = (
        or_zero(F.sum(scaled(name))) for name in (DOWNTIME, ACTUAL_CYCLE_TIME)
    )
    return (
        filter_to_scope(plant.operations, plant)
        .withColumn(
            "period_start", F.explode(F.sequence(first_window_start, "full_date"))
        )
        .groupBy("station_id", "period_start")
        .agg(
            F.count("*").alias("n_operations"),
            F.count_if(F.col(DOWNTIME) > 0).alias("n_stops"),
            from_scaled(downtime).alias("total_downtime_minutes"),
            from_scaled(run_time).alias("total_actual_minutes"),
            F.try_divide(run_time, run_time + downtime).alias("availability"),
        )
    )


def _filter_alert_candidates(operations: DataFrame, plant: Plant) -> DataFrame:
    batch_plant = plant.with_tables({OPERATIONS: operations}, unique=True)
    return prefilter_operations_by_risk(
        batch_plant, plant.settings.monitoring.alert_threshold
    )


def _build_alert_rows(operations: DataFrame, plant: Plant) -> DataFrame:
    """Score a micro-batch and return its alerts, reading and joining only the cars it references."""
    batch_plant = plant.with_tables({OPERATIONS: operations}, unique=True).narrowed(
        UNITS, lambda cars: _lookup_stored_rows(operations, cars, "unit_id")
    )
    return (
        score_operations(batch_plant)
        .withColumn("risk_score", round_score())
        .filter(F.col("risk_score") >= plant.settings.monitoring.alert_threshold)
        .select("operation_id", "unit_id", "station_id", "date_id", "risk_score")
    )


def _union_defects_and_operations(plant: Plant) -> DataFrame:
    """Union new defects and new operation IDs into a single stream."""
    return union_all(
        [
            plant.defects.select(*_DEFECT_COLUMNS),
            plant.operations.select("operation_id"),
        ]
    )


def _match_defects_to_operations(arrivals: DataFrame, plant: Plant) -> DataFrame:
    """Match new defects to operations, and rematch earlier defects whose operation just arrived.

    Joining against the journal handles out-of-order data without streaming state. The join key can
    be skewed, as one operation may have a large share of all defects; ``lookup`` splits such keys.
    """
    is_defect = F.col("defect_id").isNotNull()
    join_keys = ["operation_id"]
    new_operations = arrivals.filter(~is_defect).select(*join_keys)
    stored_defects = filter_to_key_range(
        new_operations, plant.defects.select(*_DEFECT_COLUMNS), "operation_id"
    )
    defects_to_rematch = lookup(
        stored_defects, new_operations, join_keys, row_id="defect_id", how="left_semi"
    )
    defects = union_all([arrivals.filter(is_defect), defects_to_rematch]).distinct()

    detail_columns = ("worker_id", "shift_name", DOWNTIME)
    operations = _lookup_stored_rows(defects, plant.operations, "operation_id").select(
        *join_keys, *detail_columns, F.col("received_at").alias("done_at")
    )
    lag_seconds = (F.col("received_at") - F.col("done_at")).cast("decimal(20, 6)")
    is_matched = is_true(
        F.abs(lag_seconds) <= plant.settings.monitoring.match_hours * 3600
    )
    return lookup(defects, operations, join_keys, row_id="defect_id").select(
        "defect_id",
        *join_keys,
        is_matched.alias("is_matched"),
        *(F.when(is_matched, F.col(name)).alias(name) for name in detail_columns),
        F.when(is_matched, lag_seconds.cast("double")).alias("lag_seconds"),
    )


def _lookup_stored_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    return get_matching_stored_rows(batch, filter_to_key_range(batch, stored, key), key)


OPERATION_INGEST = Monitor("live_operation", (OPERATIONS,), _validate_operations)
OEE_DAILY = Monitor(
    "live_oee_daily",
    (OPERATIONS, DEFECTS),
    _aggregate_by_station_day,
    _build_oee_rows,
    key=("station_id", "full_date"),
)
UNIT_PROGRESS = Monitor(
    "live_unit_progress",
    (OPERATIONS,),
    _aggregate_visits_by_car,
    _build_progress_rows,
    key=("unit_id",),
)
DOWNTIME_PERIODS = Monitor(
    "live_downtime_period",
    (OPERATIONS,),
    _aggregate_sliding_windows,
    key=("station_id", "period_start"),
)
RISK_ALERTS = Monitor(
    "live_risk_alert",
    (OPERATIONS,),
    lambda plant: plant.operations,
    _build_alert_rows,
    shortlist=_filter_alert_candidates,
)
DEFECT_MATCH = Monitor(
    "live_defect_match",
    (OPERATIONS, DEFECTS),
    _union_defects_and_operations,
    _match_defects_to_operations,
    key=("defect_id",),
)

MONITORS = {
    monitor.name: monitor
    for monitor in (
        OPERATION_INGEST,
        OEE_DAILY,
        UNIT_PROGRESS,
        DOWNTIME_PERIODS,
        RISK_ALERTS,
        DEFECT_MATCH,
    )
}
