"""Validate and deduplicate raw rows before loading them into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taktline.functions.columns import fingerprint
from taktline.functions.dates import to_calendar_date
from taktline.functions.frames import union_all
from taktline.functions.joins import (
    fits_broadcast,
    is_auto_broadcast,
    is_small,
    lookup,
    split_by_candidate_keys,
)
from taktline.functions.layout import PartitionLayout
from taktline.operators.constraints import Rule, describe_violations, get_row_rules
from taktline.settings import CalendarSettings
from taktline.sources.folders import materialize
from taktline.sources.schema import DATES, ForeignKey, TableSpec, get_foreign_keys
from taktline.sources.tables import N_COPIES, RAW_LINE, REJECTION_REASON

# Optional input column. When different rows share a primary key, the lowest position is kept.
POSITION_COLUMN = "place"


def build_calendar_rules(table: TableSpec, calendar: CalendarSettings) -> list[Rule]:
    """Build a foreign key rule that checks each date id column against the calendar."""
    date_columns = [fk.column for fk in get_foreign_keys(table) if fk.parent == DATES]
    return [
        Rule(
            name,
            "foreign_key",
            F.col(name).isNotNull() & to_calendar_date(name, calendar).isNull(),
        )
        for name in date_columns
    ]


def key_layout(raw: DataFrame, table: TableSpec) -> PartitionLayout:
    """Return the partition layout that :func:`validate_rows` uses for a table."""
    return PartitionLayout.of(_with_rejection_columns(raw), table.key)


def validate_rows(
    raw: DataFrame,
    table: TableSpec,
    parents: Mapping[ForeignKey, DataFrame],
    calendar: CalendarSettings | None,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Deduplicate a table's rows, count their copies and add a rejection reason to invalid rows.

    ``parents`` holds the accepted rows of the parent tables, so rejections cascade to child rows.
    Malformed lines keep their original text and rejection reason.
    Passing a precomputed :func:`key_layout` as ``layout`` avoids an extra scan.
    """
    raw = _with_rejection_columns(raw)
    # Coalesce broadcast-sized master data to a single partition to avoid any shuffle.
    raw = raw.coalesce(1) if not table.is_fact and fits_broadcast(raw) else raw
    position_aggs = (
        [F.min(POSITION_COLUMN).alias(POSITION_COLUMN)]
        if POSITION_COLUMN in raw.columns
        else []
    )
    df = raw
    dedup_columns = [*table.columns, RAW_LINE, REJECTION_REASON]
    rules = get_row_rules(table) + (
        build_calendar_rules(table, calendar) if calendar else []
    )
    for fk, parent_df in parents.items():
        flag_column = f"_lists_{fk.column}"
        parent_keys_df = parent_df.select(F.col(fk.parent_column).alias(fk.column))
        parent_keys_df = (
            parent_keys_df
            if fk.parent_column == fk.parent.key
            else parent_keys_df.distinct()
        )
        if fits_broadcast(parent_keys_df) or is_small(raw):
            lookup_df = parent_keys_df.withColumn(flag_column, F.lit(True))
            df = lookup(
                df,
                lookup_df,
                [fk.column],
                row_id=fingerprint(dedup_columns),
                sample_from=raw,
            )
            is_orphan = F.col(fk.column).isNotNull() & F.col(flag_column).isNull()
        else:
            # For a large parent, anti-join only the key column, then join full rows to the missing keys.
            child_keys_df = raw.select(fk.column).dropna().distinct()
            missing_keys_df = materialize(
                child_keys_df.join(parent_keys_df.hint("merge"), fk.column, "left_anti")
            )
            lookup_df = missing_keys_df.withColumn(flag_column, F.lit(True))
            df = _join_missing_parent_keys(
                df, lookup_df, fk.column, row_id=fingerprint(dedup_columns)
            )
            is_orphan = F.col(flag_column).isNotNull()
        rules.append(Rule(fk.column, "foreign_key", is_orphan))
    validated_df = df.withColumn(
        REJECTION_REASON, F.coalesce(REJECTION_REASON, describe_violations(rules))
    )
    return (layout or key_layout(raw, table)).aggregate(
        validated_df,
        lambda subset_df: subset_df.groupBy(*dedup_columns).agg(
            F.count("*").alias(N_COPIES), *position_aggs
        ),
    )


def has_duplicate_keys(valid_df: DataFrame, table: TableSpec) -> bool:
    """Return whether valid rows share a primary key. Only the key column is read and shuffled."""
    return valid_df.groupBy(table.key).count().filter(F.col("count") > 1).count() > 0


def resolve_key_conflicts(df: DataFrame, table: TableSpec) -> DataFrame:
    """Reject all but one row in each group of valid rows that share a unique key.

    Primary key conflicts are resolved first, keeping the row with the lowest position, or the
    lowest values if there is no position column. Among the remaining rows, conflicts on each other
    unique key are resolved by keeping the lowest primary key.
    """
    tiebreakers = [POSITION_COLUMN] if POSITION_COLUMN in df.columns else table.columns
    for unique_keys, sort_keys in (
        ([(table.key,)], tiebreakers),
        (table.further_keys, [table.key]),
    ):
        # Salt rejected rows to exclude them from conflicts, even if many share a key such as null.
        rejected_salt = F.when(
            F.col(REJECTION_REASON).isNotNull(), fingerprint([*table.columns, RAW_LINE])
        )
        rules = []
        for key in unique_keys:
            rank = F.row_number().over(
                Window.partitionBy(*key, rejected_salt).orderBy(*sort_keys)
            )
            rules.append(Rule(",".join(key), "unique", rank > 1))
        df = df.withColumn(
            REJECTION_REASON, F.coalesce(REJECTION_REASON, describe_violations(rules))
        )
    return df.drop(POSITION_COLUMN)


def _with_rejection_columns(raw: DataFrame) -> DataFrame:
    if REJECTION_REASON in raw.columns:
        return raw
    return raw.withColumns(
        dict.fromkeys([RAW_LINE, REJECTION_REASON], F.lit(None).cast("string"))
    )


def _join_missing_parent_keys(
    df: DataFrame, missing_keys_df: DataFrame, join_key: str, row_id: Column
) -> DataFrame:
    """Left join rows to the keys missing from their parent table, shuffling only likely orphans."""
    if is_auto_broadcast(missing_keys_df):
        return df.join(missing_keys_df, join_key, "left")
    candidates_df, non_orphans_df = split_by_candidate_keys(
        df, missing_keys_df.select(join_key)
    )
    # Materialize the candidates so that hot key detection does not rescan the full table.
    return union_all(
        [
            lookup(
                materialize(candidates_df), missing_keys_df, [join_key], row_id=row_id
            ),
            non_orphans_df,
        ]
    )
