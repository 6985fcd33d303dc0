"""Work that depends on the order of all rows, without bringing the rows into one task.

The order is cut into many key ranges. Windows run inside the ranges, and a summary with one row
per range carries totals or last values across the cuts. The number of ranges is capped, so that
summary can be broadcast. A row's range is a pure function of its key, so a retried task puts it
in the same place again.

In all functions, ``order`` must identify a row and sorts ascending with nulls first.
``sample_from`` is a cheaper frame with much the same keys, such as the raw table behind ``rows``.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from taktline.functions.columns import as_column, is_true, or_zero
from taktline.functions.frames import global_window, sample_for_partitioning
from taktline.session import get_shuffle_partitions

SortOrder = Sequence[Column | str]

_RANGE_ID_COLUMN = "_range"
# Several ranges share a partition, which evens out the collisions of hashing them.
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 16
_HISTOGRAM_BITS = 12


def nulls_last(*names: str) -> list[Column]:
    """An order by the named columns in which nulls come after all values."""
    return [key for name in names for key in (F.col(name).isNull(), F.col(name))]


def with_running_totals(
    rows: DataFrame,
    order: SortOrder,
    amounts: Mapping[str, Column],
    *,
    sample_from: DataFrame | None = None,
    grand_totals: bool = False,
) -> DataFrame:
    """Add, under each given name, the sum of an amount over this row and all before it.

    With ``grand_totals``, a column ``all_<name>`` holds the sum over all rows as well.
    """
    ranged = _with_range_id(rows, order, sample_from)
    ranges = global_window(_RANGE_ID_COLUMN)
    earlier = ranges.rowsBetween(Window.unboundedPreceding, -1)
    every = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = {
        f"_before_{name}": or_zero(F.sum(name).over(earlier)) for name in amounts
    }
    overall = {
        f"all_{name}": F.sum(name).over(every) for name in amounts if grand_totals
    }
    summary = (
        ranged.groupBy(_RANGE_ID_COLUMN)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(carried | overall)
        .drop(*amounts)
    )

    so_far = (
        Window.partitionBy(_RANGE_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged.withColumns(
            {name: F.sum(amount).over(so_far) for name, amount in amounts.items()}
        )
        .join(F.broadcast(summary), _RANGE_ID_COLUMN, "left")
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in amounts})
        .drop(_RANGE_ID_COLUMN, *carried)
    )


def with_row_number(
    rows: DataFrame,
    order: SortOrder,
    name: str,
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column that numbers the rows from 1 without gaps."""
    return with_running_totals(rows, order, {name: F.lit(1)}, sample_from=sample_from)


def with_previous_row(
    rows: DataFrame,
    order: SortOrder,
    columns: Sequence[str],
    name: str,
    *,
    sample_from: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add a struct with some columns of the row just before; null for the very first row.

    ``partitions`` fixes the number of tasks that sort the ranges.
    """
    ranged = _with_range_id(rows, order, sample_from, partitions)
    dealt = ranged.repartition(partitions, _RANGE_ID_COLUMN) if partitions else ranged
    values = F.struct(*columns)
    summary = (
        ranged.groupBy(_RANGE_ID_COLUMN)
        .agg(F.max_by(values, _sort_key(order)).alias("_last"))
        .select(
            _RANGE_ID_COLUMN,
            F.lag("_last").over(global_window(_RANGE_ID_COLUMN)).alias("_carried"),
        )
    )
    return (
        dealt.withColumn(
            name,
            F.lag(values).over(Window.partitionBy(_RANGE_ID_COLUMN).orderBy(*order)),
        )
        .join(F.broadcast(summary), _RANGE_ID_COLUMN, "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop(_RANGE_ID_COLUMN, "_carried")
    )


def values_at_positions(
    rows: DataFrame, value: Column, positions: Iterable[int], low: int, high: int
) -> dict[int, int]:
    """The whole numbers that stand at some positions, counted from 0, once sorted.

    ``low`` and ``high`` enclose all values. Nothing is sorted: each pass over ``rows`` draws a
    histogram of a few thousand bars, and the next pass looks only inside the bars that hold a
    wanted position. Six passes resolve any 64-bit range, and most data needs two or three.
    """
    # For each position, the span that holds it and its offset among the values in that span.
    targets = {position: (low, high, position) for position in positions}
    while spans := {(start, end) for start, end, _ in targets.values() if start < end}:
        bars = _histogram(rows, value, spans)
        for position, (start, end, offset) in targets.items():
            if start < end:
                inside = [bar for bar in bars if start <= bar.low <= end]
                before = [0, *accumulate(bar.n_values for bar in inside)]
                hit = bisect_right(before, offset) - 1
                targets[position] = (
                    inside[hit].low,
                    inside[hit].high,
                    offset - before[hit],
                )
    return {position: start for position, (start, _, _) in targets.items()}


def _histogram(rows: DataFrame, value: Column, spans: set[tuple[int, int]]) -> list:
    """The non-empty bars of some disjoint spans, in ascending order."""
    choices = []
    for number, (start, end) in enumerate(spans):
        dropped_bits = max(0, (end - start).bit_length() - _HISTOGRAM_BITS)
        step = F.shiftright(value, dropped_bits) - (start >> dropped_bits)
        choices.append(F.when(value.between(start, end), step * len(spans) + number))
    bar = F.coalesce(*choices)
    bars = (
        rows.filter(bar.isNotNull())
        .groupBy(bar.alias("bar"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("n_values"),
        )
    )
    return sorted(bars.drop("bar").collect())


def _sort_key(order: SortOrder) -> Column:
    return F.struct(
        *[as_column(key).alias(f"k{place}") for place, key in enumerate(order)]
    )


def _with_range_id(
    rows: DataFrame,
    order: SortOrder,
    sample_from: DataFrame | None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the number of each row's key range. There are at most about ``_MAX_RANGES``.

    The number is found by binary search, one bit per projection, which stays in generated code.
    """
    keys = (rows if sample_from is None else sample_from).select(
        _sort_key(order).alias("_key")
    )
    cuts = _compute_range_boundaries(keys, partitions)
    cuts_type = ArrayType(keys.schema["_key"].dataType)
    ranged = rows.withColumns({"_key": _sort_key(order), _RANGE_ID_COLUMN: F.lit(0)})
    for bit in reversed(range(len(cuts).bit_length())):
        # As JSON, the cuts that decide a bit enter the plan as one constant instead of thousands.
        listed = ",".join(cuts[2**bit - 1 :: 2 ** (bit + 1)])
        deciding = F.from_json(F.lit(f"[{listed}]"), cuts_type)
        is_past = is_true(F.get(deciding, F.col(_RANGE_ID_COLUMN)) <= F.col("_key"))
        ranged = ranged.withColumn(
            _RANGE_ID_COLUMN, 2 * F.col(_RANGE_ID_COLUMN) + is_past.cast("int")
        )
    return ranged.drop("_key")


def _compute_range_boundaries(
    keys: DataFrame, partitions: int | None = None
) -> list[str]:
    """Ascending keys, as JSON, that divide all keys into ranges of about equal size."""
    partitions = max(partitions or 0, get_shuffle_partitions(keys.sparkSession))
    n_ranges = min(_RANGES_PER_PARTITION * partitions, _MAX_RANGES)
    sample = sample_for_partitioning(keys, n_ranges * _SAMPLES_PER_RANGE)
    picked = F.filter(
        F.sort_array(F.collect_list("_key")),
        lambda _, place: place % _SAMPLES_PER_RANGE == 0,
    )
    cuts = sample.agg(F.transform(picked, lambda key: F.to_json(key))).first()[0]
    # Without any cut the range would be a constant, and a join on it would have no key.
    return cuts or ["{}"]
