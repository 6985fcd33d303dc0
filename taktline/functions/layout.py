"""High-cardinality aggregation of large tables with bounded task size.

Spark partially aggregates each input split before the shuffle. When grouping keys are nearly
unique, this saves nothing and the task holds its entire split uncompressed. Such tables are
therefore repartitioned first, with the partition count derived from the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.joins import is_small

_ROWS_PER_TASK = 1_000_000
_SAMPLES_PER_TASK = 200


@dataclass(frozen=True)
class PartitionLayout:
    """Hash partitioning scheme for a table. Small tables keep Spark's default partitioning."""

    columns: tuple[str, ...]
    partitions: int | None = None
    # Hashes of hot keys that would each fill half a task, so there are at most two per task.
    hot_values: tuple[int, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> PartitionLayout:
        """Estimate a layout from a sample of the key columns. The sample never affects results."""
        if is_small(rows):
            return cls(columns)
        sample_df = rows.select(*columns).sample(
            fraction=_SAMPLES_PER_TASK / _ROWS_PER_TASK, seed=0
        )
        counts_df = sample_df.groupBy(F.xxhash64(*columns).alias("value")).count()
        hot_key_hash = F.when(F.col("count") > _SAMPLES_PER_TASK // 2, F.col("value"))
        n_samples, hot_values = counts_df.agg(
            F.sum("count"), F.collect_list(hot_key_hash)
        ).first()
        min_partitions = math.ceil((n_samples or 0) / _SAMPLES_PER_TASK)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(columns, max(min_partitions, parallelism), tuple(sorted(hot_values)))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by the layout's columns if a partition count is set."""
        return (
            rows.repartition(self.partitions, *self.columns)
            if self.partitions
            else rows
        )

    def aggregate(
        self, rows: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``agg_fn``, whose grouping keys must include the layout's columns.

        Hot keys are still partially aggregated before the shuffle to avoid skewed tasks.
        """
        if not self.hot_values:
            return agg_fn(self.deal(rows))
        is_hot = F.xxhash64(*self.columns).isin(*self.hot_values)
        return agg_fn(self.deal(rows.filter(~is_hot))).unionByName(
            agg_fn(rows.filter(is_hot))
        )
