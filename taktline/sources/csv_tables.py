"""Read and write UTF-8 CSV with headers, round-tripping arbitrary text without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from taktline.sources.schema import COLUMN_DEFAULTS, TableSpec
from taktline.sources.tables import RAW_LINE, REJECTION_REASON

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Spark reads an unquoted empty field as null under any null marker. With the default marker it
# would read a quoted empty field as null too, so the marker is set to a Unicode noncharacter.
_UNUSED_NULL_MARKER = chr(0xFFFF)
_CORRUPT_RECORD_COLUMN = "_misshapen_line"
_ROWS_PER_FILE = 250_000


def write_csv(
    rows: DataFrame, path: str, *, overwrite: bool = True, split: bool = True
) -> None:
    """Write a CSV dataset, encoding nulls as empty fields and empty strings as a pair of quotes.

    Values may contain line breaks, so the files are not splittable. ``split`` caps rows per file.
    """
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    formatted = rows.withColumns(
        {name: _format_plain_decimal(rows[f"`{name}`"]) for name in double_columns}
    )
    writer = formatted.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE if split else 0
    )
    writer.csv(path, mode="overwrite" if overwrite else "error")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv`. All columns are strings unless a schema is given."""
    options = {"multiLine": True, "lineSep": "\n", "nullValue": _UNUSED_NULL_MARKER}
    return spark.read.options(**_CSV_OPTIONS, **options, mode="FAILFAST").csv(
        path, schema=schema
    )


def read_csv_table(
    spark: SparkSession, path: str, table: TableSpec, *, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, using the table's schema.

    Columns are matched by name. A record with the wrong field count or an unparseable value is
    returned with null data columns, its raw line and a rejection reason. Set ``line_breaks`` to
    False if quoted fields contain no line breaks, so that large files can be split across tasks.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": line_breaks,
        "nullValue": _UNUSED_NULL_MARKER,
    }
    header = spark.read.options(**options).csv(path).schema
    # Disable column pruning: Spark only checks the field count when it parses every field.
    reader = spark.read.options(**options, enforceSchema=False, columnPruning=False)
    read_schema = StructType(
        [*header, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    raw_df = reader.csv(
        path, read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )

    values = {
        field.name: F.lit(COLUMN_DEFAULTS.get(field.name)) for field in table.schema
    }
    reasons = [F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "line: field count")]
    for name in (name for name in table.columns if name in header.names):
        values[name] = parse_text(
            F.col(name), table.schema[name].dataType, exponents=True
        )
        reasons.append(
            F.when((F.col(name) != "") & values[name].isNull(), f"{name}: unreadable")
        )
    is_valid = F.col(REJECTION_REASON).isNull()
    raw_line = F.to_csv(
        F.struct(*(raw_df[i] for i in range(len(header)))), {"escape": '"'}
    )
    return raw_df.withColumn(REJECTION_REASON, F.coalesce(*reasons)).select(
        *(
            F.when(is_valid, values[f.name]).cast(f.dataType).alias(f.name)
            for f in table.schema
        ),
        F.when(~is_valid, F.coalesce(_CORRUPT_RECORD_COLUMN, raw_line)).alias(RAW_LINE),
        REJECTION_REASON,
    )


def fail_on_malformed(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Add a check that fails the query at execution time if any record is malformed."""
    if REJECTION_REASON not in rows.columns:
        return rows
    error = F.raise_error(
        F.concat_ws(": ", F.lit(table.name), REJECTION_REASON, RAW_LINE)
    )
    return rows.filter(F.when(F.col(REJECTION_REASON).isNull(), True).otherwise(error))


def parse_text(text: Column, data_type: DataType, *, exponents: bool = False) -> Column:
    """Parse a string column as the given type, returning null on invalid input or overflow.

    Numbers are plain digits with an optional minus sign. Integers may end in ``.0``, which is how
    spreadsheet and dataframe tools write id columns containing nulls. With ``exponents``, doubles
    may also use scientific notation such as ``1.5E7``. Dates are ``yyyy-mm-dd``.
    """
    if isinstance(data_type, IntegralType):
        digits = F.substring_index(text, ".", 1)
        return F.when(text.rlike(r"\A-?[0-9]+(\.0)?\z"), digits.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = text.try_cast(data_type)
        exponent = "([eE][-+]?[0-9]+)?" if exponents else ""
        is_number = text.rlike(rf"\A-?[0-9]+(\.[0-9]+)?{exponent}\z")
        return F.when(is_number & (F.abs(number) < float("inf")), number)
    if isinstance(data_type, DateType):
        is_date = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
        return F.when(is_date, text.try_cast(data_type))
    return text.try_cast(data_type)


def _format_plain_decimal(number: Column) -> Column:
    """Format a double in plain notation, e.g. 28856991.76 instead of Java's 2.885699176E7."""
    magnitude = F.abs(number)
    large = F.when(
        magnitude.between(1e7, 1e17), number.cast("decimal(38, 20)").cast("string")
    )
    small = F.when(
        magnitude.between(1e-6, 1e-3), number.cast("decimal(38, 30)").cast("string")
    )
    trimmed = F.regexp_replace(F.coalesce(large, small), r"(?<=\d)0+$", "")
    return F.coalesce(trimmed, number.cast("string"))
