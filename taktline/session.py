"""Spark session creation and configuration helpers. Results do not depend on session config."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Write accepted and quarantined rows concurrently to avoid sorting by output partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("taktline").config(
        map={**_SPARK_CONFIG, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles where Spark cannot coalesce small partitions.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set. Otherwise uses one partition per core,
    with Spark's default as the minimum on a cluster, which may still be scaling up.
    """
    config_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get(config_key))
    if spark.conf.get(config_key, None) is not None:
        return n_partitions
    return cores if is_local_mode(spark) else max(cores, n_partitions)


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session options that are not already set, and unset them on exit."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
