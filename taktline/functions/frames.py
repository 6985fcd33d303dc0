"""DataFrame-level helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktline.functions.columns import as_column
from taktline.session import get_shuffle_partitions

_EXPANSION_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Each union re-analyzes the plan, so a balanced tree is much faster to build than a chain.
    middle = len(dfs) // 2
    left_df = union_all(dfs[:middle])
    right_df = union_all(dfs[middle:])
    return left_df.unionByName(right_df, allowMissingColumns=True)


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Aggregate ``df`` into a fixed set of rows in a single pass, even if it is empty.

    Each spec defines one output row, mapping column names to literals or aggregate expressions.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row_spec.items()])
        for row_spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("results")).select(F.inline("results"))


def global_window(*order_by: Column | str) -> WindowSpec:
    """Return an unpartitioned window, for master data or summaries of bounded size.

    It runs in a single task. For fact tables, use :mod:`taktline.functions.ordering` instead.
    """
    return Window.orderBy(*order_by) if order_by else Window.partitionBy()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def sample_for_partitioning(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows to plan partitioning. The sample never affects results."""
    return df.sample(fraction=min(1.0, sample_size / max(df.count(), 1)), seed=0)


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Distribute rows across all shuffle partitions before an explode.

    Spark would otherwise coalesce partitions based on the pre-explode size. The keys are hashed
    first so that Spark does not skip the shuffle when the input was just grouped by them.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*keys))


def repeat_rows(df: DataFrame, count: Column | str, output_col: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a 1-based index in ``output_col``.

    Each count is first split into chunks distributed across the cluster, so a very large count
    causes neither an oversized array nor a straggler task. Counts below 1 produce no rows.
    """
    count = as_column(count).cast("long")
    chunk_starts = F.sequence(F.lit(1), count, F.lit(_EXPANSION_CHUNK))
    chunks_df = df.filter(count > 0).withColumn("_start", F.explode(chunk_starts))
    chunk_end = F.least(F.col("_start") + _EXPANSION_CHUNK - 1, count)
    return (
        repartition_for_explode(chunks_df, *chunks_df.columns)
        .withColumn(output_col, F.explode(F.sequence("_start", chunk_end)))
        .drop("_start")
    )
