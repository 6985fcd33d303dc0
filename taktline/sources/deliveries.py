"""Ingest CSV files of late-arriving or corrected records delivered by terminals.

Each file has its own header, and any line may be malformed. Spark's CSV reader assumes one header
for all files, silently repairs stray quotes and does not expose line numbers, so these files are
parsed with built-in string functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taktline.functions.columns import map_values
from taktline.functions.joins import lookup, filter_to_key_range
from taktline.sources.csv_tables import parse_text
from taktline.sources.folders import HadoopPath, escape_glob, materialize
from taktline.sources.schema import COLUMN_DEFAULTS, FLAG_COLUMNS, TableSpec
from taktline.sources.tables import RAW_LINE, REJECTION_REASON

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_delivery_folder(
    path: HadoopPath, table_name: str, processed_files: DataFrame | None = None
) -> DataFrame:
    """Recursively read the CSV files under a path as ``raw_csv_file`` rows.

    A file's modification time is its delivery time. Its id hashes that time, its size and its path,
    so a file resent under the same name counts as new. Files in ``processed_files`` are not opened.
    """
    relative_path = F.substr("path", F.lit(len(path.qualified()) + 1))
    columns = (
        F.xxhash64(
            F.lit(table_name), relative_path, "modificationTime", "length"
        ).alias("file_id"),
        F.lit(table_name).alias("table_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        F.col("content").cast("string").alias("csv_text"),
    )
    reader = path.spark.read.format("binaryFile")
    reader = reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    files = reader.load([escape_glob(path.path)] if path.exists() else [])
    if processed_files is not None:
        # The driver already holds the full file listing; this collects only the new entries.
        new_files = (
            files.select("path", columns[0])
            .join(processed_files, "file_id", "left_anti")
            .collect()
        )
        files = reader.load([escape_glob(file.path) for file in new_files])
    return files.select(*columns)


def filter_unprocessed_files(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the files whose id is not in ``processed_files``, skipping older row groups."""
    new_files = files.join(processed_files, "file_id", "left_anti")
    return filter_to_key_range(new_files, new_files, "delivered_at")


def parse_deliveries(files: DataFrame, table: TableSpec) -> DataFrame:
    """Parse the files delivered for ``table`` into one typed row per non-empty data line.

    Each row has ``file_id``, ``line_no`` and the table's columns, with the delivery time as
    ``received_at``. A line with invalid quoting, the wrong field count or an unparseable number
    is returned with null data columns, its ``raw_line`` and a rejection reason.
    """
    lines = _explode_numbered_lines(
        files.filter(F.col("table_name") == table.name), table
    )
    received_at = F.col("delivered_at").alias("received_at")
    return _parse_typed_columns(lines, table).select(
        "file_id",
        "line_no",
        *table.data_columns,
        received_at,
        RAW_LINE,
        REJECTION_REASON,
    )


def parse_large_files(path: HadoopPath, table: TableSpec) -> DataFrame:
    """Parse CSV files of any size under a path, using the same rules as :func:`parse_deliveries`.

    Files are split across tasks, so actual line numbers are unavailable. ``file_id`` is the file
    path, and ``line_no`` is only a sort key that preserves line order.
    """
    reader = path.spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
    raw_df = reader.text(
        [escape_glob(path.path)] if path.exists() else [], lineSep="\n"
    )
    split_start = F.col("_metadata.file_block_start")
    # Row ids within a split can differ between scans, so materialize them before use.
    lines = materialize(
        raw_df.select(
            F.col("_metadata.file_path").alias("file_id"),
            F.struct(split_start, F.monotonically_increasing_id().alias("row")).alias(
                "line_no"
            ),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    headers = lines.groupBy("file_id").agg(
        F.min(F.struct("line_no", "line")).alias("first")
    )
    headers = materialize(_with_header_positions(headers, F.col("first.line"), table))
    with_header = lookup(lines, headers, ["file_id"], row_id="line_no")
    is_data = (F.col("line_no") > F.col("first.line_no")) & (F.col("line") != "")
    return _parse_typed_columns(with_header.filter(is_data), table)


def _parse_typed_columns(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Parse typed columns by header position. Malformed lines get their raw text and a reason."""
    columns = [field for field in table.schema if field.name in table.data_columns]
    parsed = (
        lines.withColumn("fields", _split_fields(F.col("line")))
        .withColumns(
            {f"text_{name}": _get_field_text(name) for name in table.data_columns}
        )
        .withColumns(
            {
                col.name: parse_text(F.col(f"text_{col.name}"), col.dataType)
                for col in columns
            }
        )
    )
    reason = F.coalesce(
        F.when(F.col("n_columns").isNull(), "header: quoting"),
        F.when(F.col("fields").isNull(), "line: quoting"),
        F.when(F.array_size("fields") != F.col("n_columns"), "line: field count"),
        *[
            F.when(
                F.col(f"text_{name}").isNotNull() & F.col(name).isNull(),
                f"{name}: unreadable",
            )
            for name in table.data_columns
        ],
    )
    is_valid = F.col(REJECTION_REASON).isNull()
    values = {name: F.when(is_valid, F.col(name)) for name in table.data_columns}
    values[RAW_LINE] = F.when(~is_valid, F.col("line"))
    return parsed.withColumn(REJECTION_REASON, reason).withColumns(values)


def _with_header_positions(
    files: DataFrame, header_line: Column, table: TableSpec
) -> DataFrame:
    """Add each file's column count and the position of each table column in its header."""
    header = F.transform(_split_fields(header_line), _unquote)
    positions = {
        f"place_{name}": F.array_position("header", name).cast("int")
        for name in table.data_columns
    }
    with_header = files.withColumn("header", header).withColumn(
        "n_columns", F.array_size("header")
    )
    return with_header.withColumns(positions).drop("header")


def _explode_numbered_lines(files: DataFrame, table: TableSpec) -> DataFrame:
    """Explode files into numbered data lines with header positions, and repartition evenly."""
    file_lines = files.select(
        "file_id", "delivered_at", F.split("csv_text", r"\r?\n").alias("lines")
    )
    with_header = _with_header_positions(file_lines, F.col("lines")[0], table)
    return (
        with_header.select("*", F.posexplode_outer("lines").alias("index", "line"))
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("line_no", F.col("index") + 1)
        .drop("lines", "index")
        .repartition("file_id", "line_no")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null on an unclosed or stray quote."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, quoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _get_field_text(name: str) -> Column:
    """Extract a column's text: null if empty, or its default if missing from the header."""
    position = F.col(f"place_{name}")
    field = F.get("fields", position - 1)
    default = F.lit(COLUMN_DEFAULTS.get(name)).cast("string")
    text = F.when(position == 0, default).when(~field.isin("", '""'), _unquote(field))
    return (
        F.coalesce(map_values(text, {"True": "1", "False": "0"}), text)
        if name in FLAG_COLUMNS
        else text
    )
