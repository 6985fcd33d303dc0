"""File-based streaming sources and the journal that stores their deduplicated rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taktline.functions.joins import filter_to_key_range
from taktline.functions.layout import PartitionLayout
from taktline.operators.corrections import filter_new_rows
from taktline.sources.folders import HadoopPath, escape_glob
from taktline.sources.schema import TableSpec

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A source of Parquet files landing at any depth under ``<folder>/<table name><suffix>``."""

    folder: HadoopPath
    suffix: str = ""

    def inbox(self, table: TableSpec) -> HadoopPath:
        """Return the table's input folder or single file, creating a folder if neither exists."""
        input_path = self.folder / f"{table.name}{self.suffix}"
        if not input_path.exists():
            input_path.make_folder()
        return input_path

    def stream(self, table: TableSpec, max_files_per_batch: int) -> DataFrame:
        """Read the table's files as a stream, using its declared schema."""
        input_path = self.inbox(table)
        # The file source requires a directory or a glob, so match a single file with a glob.
        pattern = f"{escape_glob(self.folder.path)}/{{{input_path.name}}}"
        options = {
            "maxFilesPerTrigger": max_files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        reader = self.folder.spark.readStream.schema(table.schema).options(**options)
        return reader.parquet(
            pattern if input_path.is_file() else input_path.path,
            recursiveFileLookup=True,
        )

    def history(self, table: TableSpec) -> DataFrame:
        """Batch-read all rows received for the table so far."""
        reader = self.folder.spark.read.schema(table.schema)
        return reader.parquet(self.inbox(table).path, recursiveFileLookup=True)

    def listing(self, table: TableSpec) -> DataFrame:
        """List each input file's path, modification time and size without reading its contents."""
        reader = self.folder.spark.read.format("binaryFile")
        return reader.load(self.inbox(table).path, recursiveFileLookup=True).drop(
            "content"
        )


class Journal(Feed):
    """A deduplicated log of feed rows that serves as the source for all monitors.

    Incoming rows are checked against the IDs already in the journal, so deduplication needs no
    streaming state and detects duplicates however late they arrive.
    """

    def add(self, table: TableSpec, df: DataFrame) -> None:
        """Append rows not yet in the journal. Idempotent, even after an interrupted write."""
        new_rows = PartitionLayout.of(df, table.key).aggregate(
            df, lambda part: part.distinct()
        )
        journal_folder = self.inbox(table)
        if journal_folder.numbered_children():
            existing_rows = filter_to_key_range(df, self.history(table), table.key)
            new_rows = filter_new_rows(new_rows, existing_rows, table.key)
        elif df.isEmpty():
            # Write an empty file so the monitors can still initialize their tables.
            df.write.parquet(journal_folder.next_numbered().path)
        quarter = F.trunc(F.col("received_at").cast("date"), "quarter")
        writer = new_rows.withColumn("quarter", quarter).write.partitionBy("quarter")
        writer.parquet(journal_folder.next_numbered().path)
