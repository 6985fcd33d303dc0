"""Production routing: plan each car's operations, assign workers and generate operation keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.frames import global_window, repartition_for_explode
from taktline.functions.joins import broadcast_if_small
from taktline.functions.ordering import nulls_last, with_row_number
from taktline.sources.plant import Plant
from taktline.sources.schema import OPERATIONS, STANDARD_CYCLE_TIME, UNITS


def find_unstaffed_stations(plant: Plant) -> DataFrame:
    """Return the stations that are not the default station of any worker."""
    return plant.stations.join(
        _get_default_station_pools(plant), "station_id", "left_anti"
    )


def build_worker_pools(plant: Plant) -> DataFrame:
    """Build each station's worker pool, indexed by a zero-based ``turn``.

    A station uses its default workers, or falls back to all workers if it has none.
    """
    # Stations are master data, so their ids can be inlined in the query plan as literals.
    unstaffed_ids = [
        row.station_id
        for row in find_unstaffed_stations(plant).select("station_id").collect()
    ]
    fallback_pools_df = plant.workers.select(
        F.explode(F.lit(unstaffed_ids).cast("array<long>")).alias("station_id"),
        "worker_id",
    )
    pool_index = (
        F.row_number().over(Window.partitionBy("station_id").orderBy("worker_id")) - 1
    )
    return (
        _get_default_station_pools(plant)
        .unionByName(fallback_pools_df)
        .withColumn("turn", pool_index.cast("long"))
    )


def build_planned_operations(plant: Plant) -> DataFrame:
    """Build one operation per car and station, numbered by unit id and station sequence.

    Only the cars are sorted. The operation id and worker are both derived from the car's row
    number. Workers are assigned round-robin from each station's pool to balance the workload.
    """
    pools_df = build_worker_pools(plant)
    pool_sizes_df = pools_df.groupBy("station_id").agg(F.count("*").alias("pool_size"))
    route_window = global_window("station_sequence_order", "station_id")
    route_df = (
        plant.stations.select(
            "station_id",
            STANDARD_CYCLE_TIME,
            F.row_number().over(route_window).alias("stop"),
        )
        .join(pool_sizes_df, "station_id", "left")
        .fillna({"pool_size": 0})
    )
    n_stations = plant.stations.count()
    cars_df = with_row_number(
        plant.units, ["unit_id"], "car_no", sample_from=plant.raw(UNITS)
    )
    car_index = F.col("car_no") - 1
    return (
        repartition_for_explode(cars_df, "car_no")
        .withColumn("stop", F.explode(F.sequence(F.lit(1), F.lit(n_stations))))
        .join(broadcast_if_small(route_df, bounded_by=plant.stations), "stop")
        .withColumn("turn", F.try_mod(car_index, "pool_size"))
        .join(
            broadcast_if_small(pools_df, plant.workers, n_stations),
            ["station_id", "turn"],
            "left",
        )
        .select(
            (car_index * n_stations + F.col("stop")).alias("operation_id"),
            "unit_id",
            "station_id",
            "worker_id",
            "pool_size",
            "shift_name",
            F.col("production_start_date_id").alias("date_id"),
            STANDARD_CYCLE_TIME,
        )
    )


def assign_operation_keys(plant: Plant) -> DataFrame:
    """Assign recorded operations a dense ``operation_key`` by unit, station sequence and id."""
    columns = ("operation_id", "unit_id", "station_sequence_order")
    operations_df, raw_df = (
        df.join(plant.stations, "station_id", "left").select(*columns)
        for df in (plant.operations, plant.raw(OPERATIONS))
    )
    sort_keys = [*nulls_last("unit_id", "station_sequence_order"), "operation_id"]
    return with_row_number(
        operations_df, sort_keys, "operation_key", sample_from=raw_df
    )


def _get_default_station_pools(plant: Plant) -> DataFrame:
    return plant.workers.select(
        F.col("default_station_id").alias("station_id"), "worker_id"
    )
