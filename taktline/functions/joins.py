"""Skew-aware join helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.frames import sample_for_partitioning, create_local_dataframe
from taktline.session import get_shuffle_partitions

# Hints need a safety margin: Spark estimates sizes from compressed files and cannot undo a hint.
_BROADCAST_MARGIN = 8
_SMALL_BYTES = 8 << 20
_SAMPLES_PER_PARTITION = 200
# A key is hot if it would fill half of an average shuffle partition by itself.
_SAMPLES_PER_SALT_BUCKET = _SAMPLES_PER_PARTITION // 2
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning the data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits in one task, so optimizing is not worth an extra pass."""
    return estimate_size_bytes(rows) <= _SMALL_BYTES


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Whether so many times the rows are well within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimate_size_bytes(rows) * multiplier * _BROADCAST_MARGIN <= threshold


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark would broadcast ``rows`` in a join without a hint."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(
    rows: DataFrame, bounded_by: DataFrame, multiplier: int = 1
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if the upper bound on its size is small enough.

    The bound is ``multiplier`` times the size of ``bounded_by``. Spark overestimates join output
    and would otherwise shuffle a fact table to join it to a lookup table derived from a few
    hundred rows of master data.
    """
    return F.broadcast(rows) if fits_broadcast(bounded_by, multiplier) else rows


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    row_id: Column | str,
    sample_from: DataFrame | None = None,
    how: str = "left",
    partitions: int | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    The table is broadcast if it is small enough. Otherwise hot keys, including null, are salted
    by ``row_id``, and only their lookup rows are replicated to each salt bucket.
    ``sample_from`` is a cheaper DataFrame with the same join keys as ``rows``, such as its raw
    source table. ``how`` is left, inner, left_semi or left_anti. ``partitions`` sets the number
    of join tasks when the table is too large to broadcast.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)

    def shuffle_join(
        left_df: DataFrame, right_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        if partitions:
            left_df = left_df.repartition(partitions, *keys)
            right_df = right_df.repartition(partitions, *keys).hint("merge")
        return left_df.join(right_df, keys, how)

    hot_keys = _find_hot_keys(
        rows if sample_from is None else sample_from, on, partitions
    )
    if not hot_keys:
        return shuffle_join(rows, table, on)

    hot_keys_df = F.broadcast(
        create_local_dataframe(rows.sparkSession, hot_keys, "_hash long, _slices long")
    )
    n_salt_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.withColumn("_hash", F.xxhash64(*on)).join(
            hot_keys_df, "_hash", "left"
        )
        return tagged_df.withColumn("_slice", salt).drop("_hash", "_slices")

    salted_df = add_salt(rows, F.pmod(F.xxhash64(row_id), n_salt_buckets))
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), n_salt_buckets - 1)))
    return shuffle_join(salted_df, replicated_df, [*on, "_slice"]).drop("_slice")


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches and definite non-matches without shuffling them.

    This prefilters an exact join when ``keys`` is too large to broadcast. Only a blocked Bloom
    filter is broadcast, in which each key sets three bits of one word. The false positive rate
    is about 1 in 1,000 at one million keys and 1 in 8 at fifteen million.
    """
    on = keys.columns
    key_types_match = rows.select(*on).dtypes == keys.dtypes
    if not key_types_match or is_small(rows) or fits_broadcast(keys):
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_SIEVE_WORDS))
    bit_positions = [
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        for shift in (40, 48, 56)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(F.broadcast(bloom_df), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def filter_to_key_range(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Filter ``existing_df`` to the min/max key range of ``rows`` ahead of a join.

    Keys increase over time, so for a recent batch Parquet statistics prune most of the table.
    """
    # Collect the bounds as strings to avoid time zone conversion of timestamps in Python.
    bounds = rows.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    low, high = (
        F.lit(bound).cast(existing_df.schema[key].dataType) for bound in bounds
    )
    return existing_df.filter(F.col(key).between(low, high))


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], partitions: int | None = None
) -> list[tuple[int, int]]:
    """Return each hot key's hash and salt bucket count (at most about two keys per partition)."""
    sample_size = _SAMPLES_PER_PARTITION * max(
        partitions or 0, get_shuffle_partitions(rows.sparkSession)
    )
    counts_df = (
        sample_for_partitioning(rows.select(*on), sample_size)
        .groupBy(F.xxhash64(*on))
        .count()
    )
    hot_counts = counts_df.filter(F.col("count") > _SAMPLES_PER_SALT_BUCKET).collect()
    return [
        (key_hash, math.ceil(count / _SAMPLES_PER_SALT_BUCKET))
        for key_hash, count in hot_counts
    ]
