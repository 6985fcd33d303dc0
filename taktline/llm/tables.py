"""Readers for corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taktline.functions.joins import estimate_size_bytes

_SMALL_TABLE_BYTES = 64 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs with few files for parallelism."""
    docs = read_table(spark, source, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(docs) <= _SMALL_TABLE_BYTES
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(min(parallelism, 1 + (estimate_size_bytes(docs) >> 20)))
    return docs
