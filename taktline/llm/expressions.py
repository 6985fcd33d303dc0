"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_CHUNK = 256
_NUM_FOLDS = 5


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, or null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_passthrough_columns(
    docs: DataFrame, keep: Sequence[str] | None, output_cols: Iterable[str]
) -> list[str]:
    """Return the columns in ``keep`` (all if None), except those that collide with an output."""
    reserved_names = {name.lower() for name in output_cols}
    return [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in reserved_names
    ]


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal from nested lists and dicts, parsed once during plan optimization."""
    return F.from_json(
        F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), schema
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Inlined in a higher-order function's lambda, it would be recomputed for each element.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an integer array, starting from 0.

    The result is the exclusive scan followed by the overall total. Appending copies the array, so
    long arrays are scanned in chunks to avoid quadratic time.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), item)))

        return F.aggregate(items, F.array(initial).cast("array<int>"), append_next)

    def split_into_chunks(items: Column) -> Column:
        chunk_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_CHUNK))
        return F.transform(
            chunk_starts, lambda start: F.slice(items, start, _SCAN_CHUNK)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        carries = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.transform(
                carries,
                lambda carry, i: F.slice(scan(chunks[i], carry), 1, _SCAN_CHUNK),
            )
        )

    return let(let(values, split_into_chunks), scan_chunks)
