"""Access to the plant's tables and settings, used as the input to every operator."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taktline.functions.dates import MONTH_ID, to_month_id
from taktline.functions.layout import PartitionLayout
from taktline.settings import DEFAULTS, Settings
from taktline.sources import normalized, schema
from taktline.sources.csv_tables import read_csv_table, fail_on_malformed
from taktline.sources.deliveries import read_delivery_folder, filter_unprocessed_files
from taktline.sources.folders import HadoopPath
from taktline.sources.schema import TableSpec
from taktline.sources.tables import RAW_LINE, REJECTION_REASON, Table


@dataclass(frozen=True)
class _Input:
    # May include source-specific columns in addition to the declared ones.
    rows: DataFrame
    has_copies: bool
    layouts: dict[str, PartitionLayout] = field(default_factory=dict)


def _distinct_rows_property(table: TableSpec) -> property:
    return property(
        lambda plant: plant.distinct(table), doc=f"The distinct rows of {table.name}."
    )


@dataclass(frozen=True)
class Plant:
    """Plant tables, loaded lazily from a folder or supplied as DataFrames."""

    spark: SparkSession
    folder: str | None = None
    settings: Settings = DEFAULTS
    _given: Mapping[TableSpec, _Input] = field(default_factory=dict, repr=False)
    _opened: dict[TableSpec, _Input] = field(default_factory=dict, repr=False)

    trims = _distinct_rows_property(schema.TRIMS)
    suppliers = _distinct_rows_property(schema.SUPPLIERS)
    parts = _distinct_rows_property(schema.PARTS)
    stations = _distinct_rows_property(schema.STATIONS)
    workers = _distinct_rows_property(schema.WORKERS)
    bom = _distinct_rows_property(schema.BOM)
    orders = _distinct_rows_property(schema.ORDERS)
    units = _distinct_rows_property(schema.UNITS)
    operations = _distinct_rows_property(schema.OPERATIONS)
    defects = _distinct_rows_property(schema.DEFECTS)
    usage = _distinct_rows_property(schema.USAGE)

    def raw(self, table: TableSpec) -> DataFrame:
        """Return a table as stored, including duplicates. Malformed CSV records fail the query."""
        return fail_on_malformed(self._input(table).rows, table).select(*table.columns)

    def unchecked(self, table: TableSpec) -> DataFrame:
        """Like :meth:`raw`, but keep malformed records with their raw line and rejection reason."""
        df = self._input(table).rows
        return df.select(
            *table.columns,
            *([RAW_LINE, REJECTION_REASON] if REJECTION_REASON in df.columns else []),
        )

    def distinct(self, table: TableSpec, *columns: str) -> DataFrame:
        """Return a deduplicated table. Warehouse tables are already unique and need no shuffle.

        Duplicates share a key, so the shuffle is by key alone and a downstream join on that key
        reuses the partitioning. If no such join follows, pass the required ``columns``: this allows
        a hash aggregate, whereas non-grouping string columns force a sort aggregate. If they include
        the unit key, the shuffle is by unit, which minimizes shuffling for per-unit aggregations.
        """
        df = self.raw(table).select(table.key, *columns) if columns else self.raw(table)
        if not self._input(table).has_copies:
            return df
        dedup_columns = df.columns if columns else [table.key]
        layout = self.layout(
            table, schema.UNITS.key if schema.UNITS.key in columns else None
        )
        return layout.aggregate(
            df, lambda partitioned: partitioned.dropDuplicates(dedup_columns)
        )

    def layout(self, table: TableSpec, column: str | None = None) -> PartitionLayout:
        """Return a layout of size-bounded partitions by ``column``, defaulting to the table key."""
        source = self._input(table)
        column = column or table.key
        if source.rows.isStreaming:
            return PartitionLayout((column,))
        if column not in source.layouts:
            source.layouts[column] = PartitionLayout.of(source.rows, column)
        return source.layouts[column]

    def by_month(self, table: TableSpec) -> DataFrame:
        """Return distinct operations or defects with ``month_id`` for warehouse partition pruning."""
        df = self._input(table).rows
        if MONTH_ID in df.columns:
            return df.select(*table.columns, MONTH_ID)
        month = to_month_id(schema.PARTITION_DATE_COLUMNS[table.name])
        return self.distinct(table).withColumn(MONTH_ID, month)

    def delivered_files(
        self, table: TableSpec, seen: DataFrame | None = None
    ) -> DataFrame:
        """Return a table's delivered files. Files whose ``file_id`` is in ``seen`` are not read."""
        if schema.DELIVERED_FILES not in self._given:
            landing_folder = (
                self._location(schema.DELIVERED_FILES) / schema.DELIVERED_FILES.name
            )
            if landing_folder.exists():
                return read_delivery_folder(
                    landing_folder / table.name, table.name, seen
                )
        files = self.raw(schema.DELIVERED_FILES).filter(
            F.col("table_name") == table.name
        )
        return files if seen is None else filter_unprocessed_files(files, seen)

    @cached_property
    def supplied_calendar(self) -> DataFrame | None:
        """The date dimension of a normalized warehouse, which overrides the calendar settings."""
        is_normalized = self.stored_table(normalized.MODELS.name) is not None
        return self.stored_table(schema.DATES.name).read() if is_normalized else None

    @property
    def booked_units(self) -> DataFrame | None:
        """The units of a normalized warehouse, including the totals booked in the source data."""
        has_booked_totals = self.supplied_calendar is not None and self.is_unaltered
        return self._input(schema.UNITS).rows if has_booked_totals else None

    @property
    def is_unaltered(self) -> bool:
        """Whether all tables are read from the folder, with no overrides."""
        return not self._given

    def stored_table(self, name: str, *key: str) -> Table | None:
        """Return the named warehouse table, or None if it does not exist."""
        table = self.folder and Table(
            HadoopPath(self.spark, str(self.folder)) / name, key
        )
        return table if table and table.exists() else None

    def raw_file(self, table: TableSpec) -> HadoopPath | None:
        """Find ``<name>.parquet`` or ``<name>.csv``, either of which may be a file or a folder."""
        folder = self._location(table)
        candidates = (
            folder / f"{table.name}.{suffix}" for suffix in ("parquet", "csv")
        )
        return next((file for file in candidates if file.exists()), None)

    def with_tables(
        self, tables: Mapping[TableSpec, DataFrame], *, unique: bool = False
    ) -> Plant:
        """Return a copy with these tables overridden. Set ``unique`` if they have no duplicates."""
        overrides = {
            spec: _Input(df.select(*spec.columns), spec.is_fact and not unique)
            for spec, df in tables.items()
        }
        return replace(self, _given={**self._given, **overrides})

    def narrowed(
        self, table: TableSpec, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> Plant:
        """Return a copy with ``filter_fn`` applied to one table before deduplication."""
        is_unique = not self._input(table).has_copies
        return self.with_tables({table: filter_fn(self.raw(table))}, unique=is_unique)

    def reopened(self) -> Plant:
        """Return a copy that reloads its tables from the folder."""
        return replace(self, _opened={})

    def _location(self, table: TableSpec) -> HadoopPath:
        if self.folder is None:
            raise LookupError(f"the plant has no table {table.name}")
        return HadoopPath(self.spark, str(self.folder))

    def _input(self, table: TableSpec) -> _Input:
        if table in self._given:
            return self._given[table]
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def _open(self, table: TableSpec) -> _Input:
        """Open a flat or normalized table from the warehouse, falling back to raw files."""
        folder = self._location(table)
        is_normalized = self.supplied_calendar is not None
        is_warehouse = is_normalized or (folder / table.name).exists()

        def read_table(spec: TableSpec) -> DataFrame:
            stored = Table(folder / spec.name, [spec.key])
            return stored.by_month() if is_warehouse else self._read_raw(spec)

        is_normalized |= (
            not is_warehouse and self.raw_file(normalized.MODELS) is not None
        )
        if is_normalized and table in schema.PLANT_TABLES:
            df = normalized.denormalize(table, read_table, self.settings.calendar)
        else:
            df = read_table(table)
        return _Input(df, has_copies=table.is_fact and not is_warehouse)

    def _read_raw(self, table: TableSpec) -> DataFrame:
        file = self.raw_file(table)
        if file is None:
            raise FileNotFoundError(f"{self.folder} has no table {table.name}")
        if file.path.endswith(".csv"):
            line_breaks = self.settings.sources.csv_line_breaks
            return read_csv_table(self.spark, file.path, table, line_breaks=line_breaks)
        return self.spark.read.schema(table.schema).parquet(file.path)
