"""Tests for the generic Spark helpers against pure-Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from taktline.functions import exact, ordering
from taktline.functions.columns import clip, map_values, weighted_choice
from taktline.functions.dates import to_calendar_date
from taktline.functions.frames import repeat_rows, create_local_dataframe
from taktline.functions.joins import broadcast_if_small, fits_broadcast, lookup
from taktline.functions.parallel import run_concurrently
from taktline.settings import CalendarSettings
from tests.comparison import assert_results_equal
from tests.factory import values


def get_max_partition_size(df) -> int:
    return max(
        Counter(values(df.select(F.spark_partition_id().alias("id")), "id")).values()
    )


@pytest.fixture
def sixteen_partitions(configure):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )


def test_divide_and_round_is_exact_for_all_signs(spark):
    pairs = [(n, d) for n in range(-25, 26) for d in (-10, -4, -3, 1, 2, 4, 7, 10)]
    pairs += [(2**60 + 1, 2), (2**60 + 3, 2)]
    quotients_df = create_local_dataframe(spark, pairs, "n long, d long").select(
        "n",
        "d",
        exact.divide_and_round("n", "d"),
        exact.divide_and_round("n", "d", half_even=True),
    )
    for n, d, half_up, half_even in quotients_df.collect():
        quotient = Fraction(n, d)
        assert half_even == round(quotient)
        assert half_up == math.floor(abs(quotient) + Fraction(1, 2)) * (
            -1 if quotient < 0 else 1
        )


def test_rounded_ratio_handles_nulls_zero_divisor_and_large_values(spark):
    df = create_local_dataframe(
        spark, [(1, 0), (None, 1), (1, None), (2**62, 2**61)], "n long, d long"
    )
    ratios_df = df.select(exact.rounded_ratio("n", "d", 4).alias("ratio"))
    assert values(ratios_df, "ratio") == [None, None, None, 2.0]


def test_rounded_mean_treats_doubles_as_decimals(spark):
    df = create_local_dataframe(spark, [[1.0], [1.01], [None]], "x double")
    assert round((1.0 + 1.01) / 2, 2) == 1.0
    assert tuple(df.agg(exact.rounded_mean("x"), exact.exact_sum("x")).first()) == (
        1.01,
        2.01,
    )


def test_rejects_factor_with_too_many_decimals():
    assert exact.to_scaled_factor(1.15) == 11_500
    with pytest.raises(ValueError, match="four decimals"):
        exact.to_scaled_factor(1 / 3)


def test_to_calendar_date_accepts_only_valid_dates_in_range(spark):
    calendar = CalendarSettings(date(2023, 12, 30), date(2025, 3, 1))
    date_ids = [*range(20230000, 20260000), None, 0, -20240101, 2**31 - 1, -(2**31)]
    df = create_local_dataframe(spark, [[date_id] for date_id in date_ids], "id int")
    days = [calendar.first_day + timedelta(days=n) for n in range(calendar.n_days)]
    parsed_df = df.withColumn("day", to_calendar_date("id", calendar)).dropna()
    assert values(parsed_df, "id", "day") == [
        (int(f"{day:%Y%m%d}"), day) for day in days
    ]


def test_clip_preserves_null_for_unmapped_keys(spark):
    df = create_local_dataframe(spark, [["a"], ["b"], ["A"], [None]], "key string")
    clipped_df = df.select(
        clip(map_values("key", {"a": 5.0, "b": -5.0}), 0.0, 1.0).alias("x")
    )
    assert values(clipped_df, "x") == [None, None, 0.0, 1.0]


def test_weighted_choice_follows_unnormalized_weights(spark):
    counts_df = (
        spark.range(40_000)
        .groupBy(weighted_choice({"a": 6, "b": 0, "c": 2}, 1, "id"))
        .count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {"a": 30_000, "c": 10_000}, abs=400
    )


def test_repeat_rows_distributes_large_count_across_partitions(
    spark, sixteen_partitions
):
    counts = [(1, 400_001), (2, 2), (3, 0), (4, -1), (5, None)]
    repeated_df = repeat_rows(
        create_local_dataframe(spark, counts, "id int, n int"), "n", "no"
    )
    summary_df = repeated_df.groupBy("id").agg(
        F.count("*"), F.count_distinct("no"), F.max("no")
    )
    assert sorted(summary_df.collect()) == [
        (1, 400_001, 400_001, 400_001),
        (2, 2, 2, 2),
    ]
    assert get_max_partition_size(repeated_df) < 100_000


@pytest.fixture(scope="module")
def shuffled_rows():
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None, "", "a", "A", "a ", 'q"\\', "é", "～", "😀"]
    rows = [(rng.choice(keys), row_id, rng.randrange(-5, 50)) for row_id in range(3000)]
    return rng.sample(rows, len(rows))


def sort_by_key_nulls_last(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or "", row[1]))


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_running_totals_span_partition_boundaries(spark, shuffled_rows, n_rows):
    rows = shuffled_rows[:n_rows]
    totals_df = ordering.with_running_totals(
        create_local_dataframe(spark, rows, "key string, id int, amount int"),
        [*ordering.nulls_last("key"), "id"],
        {"place": F.lit(1), "total": F.col("amount")},
        grand_totals=True,
    )
    sorted_rows = sort_by_key_nulls_last(rows)
    running_totals = list(accumulate(amount for _, _, amount in sorted_rows))
    assert values(totals_df, "place", "id", "total", "all_total") == [
        (i + 1, row[1], running_totals[i], running_totals[-1])
        for i, row in enumerate(sorted_rows)
    ]


def test_row_numbers_are_independent_of_boundary_sample(spark, shuffled_rows):
    df = create_local_dataframe(spark, shuffled_rows, "key string, id int, amount int")
    biased_sample_df = df.filter("key = 'a'")
    assert_results_equal(
        ordering.with_row_number(
            df.repartition(7), ["key", "id"], "place", sample_from=biased_sample_df
        ),
        ordering.with_row_number(df, ["key", "id"], "place"),
    )


def test_previous_row_spans_partition_boundaries_and_splits_hot_key(
    spark, shuffled_rows, sixteen_partitions
):
    df = create_local_dataframe(spark, shuffled_rows, "key string, id int, amount int")
    order_by = [*ordering.nulls_last("key"), "id"]
    lagged_df = ordering.with_previous_row(df, order_by, ["key", "id"], "last")
    sorted_rows = [row[:2] for row in sort_by_key_nulls_last(shuffled_rows)]
    expected = {
        row[1]: previous
        for row, previous in zip(sorted_rows, [None, *sorted_rows], strict=False)
    }
    actual_rows = lagged_df.withColumn("task", F.spark_partition_id()).collect()
    assert {row.id: row.last for row in actual_rows} == expected
    assert (
        max(Counter(row.task for row in actual_rows).values()) < len(shuffled_rows) / 5
    )


@pytest.mark.parametrize("spread", [1, 1000, 2**63 - 1])
def test_values_at_positions_match_full_sort(spark, spread):
    rng = random.Random(spread)
    numbers = [rng.randint(-spread, spread) for _ in range(6000)] + [0, 1] * 1500
    df = create_local_dataframe(spark, [[number] for number in numbers], "x long")
    positions = [0, 1, 2999, 4499, 4500, 7000, len(numbers) - 1]
    actual = ordering.values_at_positions(
        df, F.col("x"), positions, -(2**63), 2**63 - 1
    )
    assert actual == {position: sorted(numbers)[position] for position in positions}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (1/3 hot key, 1/6 null keys) and a lookup table covering most keys."""
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 6 != 1, F.col("id") % 997
    )
    lookup_df = spark.range(900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    return spark.range(30_000).withColumn("key", join_key), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_join_and_splits_hot_keys(
    skewed, no_broadcast, sixteen_partitions, how
):
    df, lookup_df = skewed
    joined_df = lookup(df, lookup_df, ["key"], row_id="id", how=how)
    assert_results_equal(joined_df, df.join(lookup_df, "key", how))
    assert (
        get_max_partition_size(joined_df)
        < 5_000
        <= get_max_partition_size(df.join(lookup_df, "key", how))
    )


def test_broadcasts_only_tables_within_size_threshold(spark):
    small_df = spark.range(100)
    large_df = spark.range(10**9)
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert broadcast_if_small(small_df, bounded_by=large_df) is small_df


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
