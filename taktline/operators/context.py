"""Enrich operations with car, worker, station, part and supplier attributes and defect labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import map_values
from taktline.functions.joins import broadcast_if_small, lookup
from taktline.operators.materials import TRIM_KEY, select_representative_parts
from taktline.sources.plant import Plant
from taktline.sources.schema import DEFECTS, OPERATIONS


def enrich_operations(
    plant: Plant, *, labeled: bool = False, known_cars_only: bool = False
) -> DataFrame:
    """Return one row per operation with the features expected to influence defects.

    Lookup columns are null for unmatched ids. ``labeled`` adds ``defect_occurred``.
    """
    parts = broadcast_if_small(select_representative_parts(plant), bounded_by=plant.bom)
    suppliers = plant.suppliers.select(
        F.col("supplier_id").alias("primary_supplier_id"), "reliability_score"
    )
    # Join the label first, while the operations are still partitioned by operation_id.
    operations = label_operations(plant) if labeled else plant.operations
    return (
        with_car_columns(
            operations, plant, *TRIM_KEY, how="inner" if known_cars_only else "left"
        )
        .transform(with_workplace, plant)
        .withColumn(
            "part_category",
            map_values("station_type", plant.settings.line.part_categories),
        )
        .join(parts, [*TRIM_KEY, "part_category"], "left")
        .join(suppliers, "primary_supplier_id", "left")
    )


def label_operations(plant: Plant) -> DataFrame:
    """Return one row per operation; ``defect_occurred`` is 1 if a defect references it, else 0."""
    defective_ids = plant.raw(DEFECTS).select("operation_id").distinct()
    # Co-partition the labels with the operations so the join runs in the same size-bounded tasks.
    labels = (
        plant.layout(OPERATIONS)
        .deal(defective_ids)
        .withColumn("defect_occurred", F.lit(1))
    )
    return plant.operations.join(labels, "operation_id", "left").fillna(
        {"defect_occurred": 0}
    )


def with_car_columns(
    operations: DataFrame,
    plant: Plant,
    *columns: str,
    how: str = "left",
    partitions: int | None = None,
) -> DataFrame:
    """Join car columns onto operations. A test car body can heavily skew ``unit_id``."""
    cars = plant.units.select("unit_id", *columns)
    raw_operations = plant.raw(OPERATIONS)
    return lookup(
        operations,
        cars,
        ["unit_id"],
        row_id="operation_id",
        sample_from=raw_operations,
        how=how,
        partitions=partitions,
    )


def with_workplace(operations: DataFrame, plant: Plant) -> DataFrame:
    """Add each operation's ``skill_level`` and ``station_type``."""
    worker_skills = plant.workers.select("worker_id", "skill_level")
    station_types = plant.stations.select("station_id", "station_type")
    return operations.join(worker_skills, "worker_id", "left").join(
        station_types, "station_id", "left"
    )
