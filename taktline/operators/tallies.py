"""Additive operation measures (tallies) that can be rolled up to any grain.

These counts and sums are all the station, labor and OEE reports need. The reports accept any
grain, so a single query can derive tallies directly from the operations, while a job with many
reports can reuse the small pre-aggregated :func:`summary` and scan the operations only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import is_true
from taktline.functions.exact import scaled
from taktline.sources.plant import Plant
from taktline.sources.schema import ACTUAL_CYCLE_TIME, DOWNTIME, STANDARD_CYCLE_TIME

STATION_DAY_KEYS = ("station_id", "date_id")
_SKILL_COLUMNS = ("skill_level", "is_known_worker")
_GROUPING_KEYS = {*STATION_DAY_KEYS, "worker_id", *_SKILL_COLUMNS}


def build_operation_tallies(plant: Plant) -> DataFrame:
    """Return one row of additive measures per operation.

    Durations are integer hundredths of a minute, and ``n_<name>`` counts non-null values.
    """
    durations = {
        "actual": scaled(ACTUAL_CYCLE_TIME),
        "standard": scaled(STANDARD_CYCLE_TIME),
        "variance": scaled(ACTUAL_CYCLE_TIME) - scaled(STANDARD_CYCLE_TIME),
    }
    return plant.operations.select(
        *STATION_DAY_KEYS,
        "worker_id",
        F.lit(1).alias("n_operations"),
        *[value.alias(name) for name, value in durations.items()],
        *[
            value.isNotNull().cast("int").alias(f"n_{name}")
            for name, value in durations.items()
        ],
        scaled(DOWNTIME).alias("downtime"),
        is_true(F.col(DOWNTIME) > 0).cast("int").alias("n_downtime_events"),
    )


def with_worker_skill(tallies: DataFrame, plant: Plant) -> DataFrame:
    """Add the worker's ``skill_level`` and ``is_known_worker`` to operation-level tallies."""
    skills = plant.workers.select(
        "worker_id", "skill_level", F.lit(True).alias("is_known_worker")
    )
    return tallies.join(skills, "worker_id", "left")


def roll_up(tallies: DataFrame, *keys: str) -> DataFrame:
    """Sum the tallies to the coarser grain defined by ``keys``."""
    measure_columns = [
        name for name in tallies.columns if name not in {*_GROUPING_KEYS, *keys}
    ]
    return tallies.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measure_columns]
    )


def summary(plant: Plant) -> DataFrame:
    """Aggregate operation tallies by station, date ID and worker skill."""
    return roll_up(
        with_worker_skill(build_operation_tallies(plant), plant),
        *STATION_DAY_KEYS,
        *_SKILL_COLUMNS,
    )
