"""Helpers for applying vectorized functions to documents in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taktline.llm.arrays import slice_by_size
from taktline.llm.expressions import get_passthrough_columns, quoted

# Vectorized functions need tens of bytes of working memory per byte of text.
BATCH_BYTES = 1 << 20
_ARROW_MAX_BATCH_BYTES = 4_000_000


def with_arrow_columns(
    docs: DataFrame,
    compute_columns: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    *,
    inputs: Sequence[str] = ("text",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns defined by ``schema`` to each row, without a shuffle.

    ``compute_columns`` receives the ``inputs`` columns of a batch as Arrow arrays and returns one
    array per output column.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_cols = get_passthrough_columns(docs, keep, added_schema.names)
    # Use temporary aliases, since Spark cannot pass a column with a dot in its name to Python.
    aliases = {name: f"kept_{i}" for i, name in enumerate(passthrough_cols)} | dict(
        zip(inputs, inputs)
    )
    input_df = docs.select(
        *(quoted(name).alias(alias) for name, alias in aliases.items())
    )
    passthrough_aliases = [aliases[name] for name in passthrough_cols]
    output_names = [*passthrough_aliases, *added_schema.names]
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, batch_bytes):
            outputs = compute_columns(*batch.select(inputs).columns)
            columns = [
                pa.array(values).cast(data_type)
                for values, data_type in zip(outputs, added_types)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_aliases).columns, *columns], output_names
            )

    result_df = map_text_batches(
        input_df,
        process_batches,
        StructType(
            [*(input_df.schema[name] for name in passthrough_aliases), *added_schema]
        ),
    )
    return result_df.toDF(*passthrough_cols, *added_schema.names)


def map_text_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to a DataFrame that contains long texts.

    The JVM and the Python worker each hold several off-heap copies of a transferred batch, so this
    lowers the session's Arrow batch size limit unless the user has set one.
    """
    set_conf_if_unset(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _ARROW_MAX_BATCH_BYTES,
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # The Python worker is reused, and the next task may need the memory for something else.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def set_conf_if_unset(spark: SparkSession, key: str, value: int) -> None:
    """Set a session config that a lazy query needs at execution time, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows by text with ``filter_fn``, preserving the input columns whatever it adds."""
    nested_df = docs.select(
        "text", F.struct(*map(quoted, docs.drop("text").columns), F.lit(0))
    )
    filtered_df = filter_fn(nested_df.toDF("text", "others"))
    return filtered_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of text, or one oversized text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """Build a binary array from a flat byte buffer, using ``offsets`` as in :func:`lists`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length arrays, one per field."""
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
