"""Apply incoming records to fact tables as whole-file appends or row-level upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import is_true
from taktline.functions.frames import union_all
from taktline.functions.joins import lookup, split_by_candidate_keys
from taktline.operators.constraints import describe_violations, get_row_rules
from taktline.sources.plant import Plant
from taktline.sources.schema import OPERATIONS, STATIONS, UNITS, WORKERS, TableSpec
from taktline.sources.tables import REJECTION_REASON


def validate_files(
    files: DataFrame, lines: DataFrame, malformed: DataFrame, plant: Plant
) -> DataFrame:
    """Return a status per operations file: whether it can be appended in full, or why not.

    ``lines`` and ``malformed`` are the parsed and unparseable lines of all files received so
    far. The status is the first match among empty, malformed, invalid, duplicate, orphan
    and loaded.
    """
    checked_lines = filter_lines_by_files(files, lines)
    is_orphan = F.lit(False)
    for parent in (STATIONS, WORKERS, UNITS):
        flag_column = f"has_{parent.key}"
        parent_keys = plant.distinct(parent).select(
            parent.key, F.lit(True).alias(flag_column)
        )
        checked_lines = lookup(
            checked_lines,
            parent_keys,
            [parent.key],
            row_id=_line_id(),
            sample_from=lines,
        )
        is_orphan |= F.col(flag_column).isNull()

    # A file has no duplicate ids iff the number of new ids first seen in it equals its line count.
    first_file_per_id = lines.groupBy("operation_id").agg(
        F.min(F.struct("received_at", "file_id"))["file_id"].alias("file_id")
    )
    check_results = union_all(
        [
            checked_lines.select(
                "file_id",
                F.lit(True).alias("is_line"),
                describe_violations(get_row_rules(OPERATIONS))
                .isNotNull()
                .alias("is_invalid"),
                is_orphan.alias("is_orphan"),
            ),
            malformed.select(
                "file_id",
                F.lit(True).alias("is_line"),
                F.lit(True).alias("is_malformed"),
            ),
            filter_new_rows(first_file_per_id, plant.operations, "operation_id").select(
                "file_id", F.lit(True).alias("is_new_id")
            ),
        ]
    )
    n_lines = F.count("is_line")
    status = (
        F.when(F.bool_or("is_malformed"), "malformed")
        .when(F.bool_or("is_invalid"), "invalid")
        .when(F.count("is_new_id") < n_lines, "duplicate")
        .when(F.bool_or("is_orphan"), "orphan")
        .otherwise("loaded")
    )
    file_statuses = check_results.groupBy("file_id").agg(
        n_lines.alias("n_lines"), status.alias("status")
    )
    n_appended = F.when(F.col("status") == "loaded", F.col("n_lines")).otherwise(0)
    return (
        files.select("file_id")
        .join(file_statuses, "file_id", "left")
        .fillna({"n_lines": 0, "status": "empty"})
        .withColumn("n_appended", n_appended)
    )


def filter_lines_by_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that belong to ``files``. One large file can heavily skew ``file_id``."""
    return lookup(
        lines, files.select("file_id"), ["file_id"], row_id=_line_id(), how="left_semi"
    )


def filter_new_rows(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the much larger ``stored`` table."""
    return df.join(
        get_matching_stored_rows(df, stored.select(key), key), key, "left_anti"
    )


def get_matching_stored_rows(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key appears in ``df``.

    An outer join from the small side would shuffle the whole stored table. A semi join in this
    direction lets Spark broadcast a small key set and only scan the table. For larger key sets,
    the table is pre-filtered.
    """
    candidates, _ = split_by_candidate_keys(stored, df.select(key))
    return candidates.join(df.select(key).distinct(), key, "left_semi")


def with_rule_violations(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Set the rejection reason on lines that violate a row rule, keeping any existing reason."""
    return lines.withColumn(
        REJECTION_REASON,
        F.coalesce(REJECTION_REASON, describe_violations(get_row_rules(table))),
    )


def build_upsert_rows(
    lines: DataFrame, stored: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the rows to upsert so that each key reflects its most recently received line.

    A corrected row records its source line, its previous ``unit_id`` and, in ``original``, the
    row before any correction. Lines no newer than the applied one are dropped, so the upsert is
    idempotent and independent of file order and batching.
    """
    data = F.struct(*table.data_columns)
    arrival_order = F.struct("received_at", "source_file_id", "source_line_no")
    changes = lines.withColumnsRenamed(
        {"file_id": "source_file_id", "line_no": "source_line_no"}
    )
    latest = changes.groupBy(table.key).agg(
        F.max_by(data, arrival_order).alias("data"),
        F.max(arrival_order).alias("delivery"),
    )
    was_corrected = F.col("source_file_id").isNotNull()
    current = get_matching_stored_rows(
        lines, with_provenance(stored, table), table.key
    ).select(
        table.key,
        F.when(was_corrected, arrival_order).alias("applied"),
        F.when(was_corrected, F.col("original")).otherwise(data).alias("original"),
        F.col("unit_id").alias("previous_unit_id"),
    )
    return (
        latest.join(current, table.key, "left")
        .filter(~is_true(F.col("applied") >= F.col("delivery")))
        .select("data.*", "delivery.*", "original", "previous_unit_id")
    )


def merge_action(table: TableSpec) -> Column:
    """Classify the net effect of all corrections on a row: inserted, updated or unchanged."""
    return (
        F.when(F.col("source_file_id").isNull(), "unchanged")
        .when(F.col("original").isNull(), "inserted")
        .when(F.col("original").eqNullSafe(F.struct(*table.data_columns)), "unchanged")
        .otherwise("updated")
    )


def with_provenance(stored: DataFrame, table: TableSpec) -> DataFrame:
    """Add null provenance columns if no correction has added them to the table yet."""
    if "source_file_id" in stored.columns:
        return stored
    row_schema = stored.select(*table.data_columns).schema
    column_types = {
        "source_file_id": "long",
        "source_line_no": "int",
        "original": row_schema,
    }
    return stored.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in column_types.items()}
    )


def _line_id() -> Column:
    return F.struct("file_id", "line_no")
