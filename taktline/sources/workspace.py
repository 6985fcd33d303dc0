"""Job output folder layout: warehouse tables, reports, exports, models and checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from taktline.functions.parallel import run_concurrently
from taktline.sources.csv_tables import read_csv, write_csv
from taktline.sources.folders import HadoopPath, new_shared_folder
from taktline.sources.plant import Plant
from taktline.sources.schema import PLANT_TABLES, TableSpec
from taktline.sources.tables import Table, TableVersion, reset

# Monitor tables must stay in sync with their feeds and checkpoints, so a reset preserves them.
LIVE_PREFIX = "live_"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A human-readable aggregate whose size is bounded by the master data and the calendar."""

    name: str
    rows: DataFrame
    order: Sequence[Column | str] = ()


class Workspace:
    """A job output folder. Jobs that use the same folder share its tables."""

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        """Use ``output``, or else a new folder under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.root = (
            HadoopPath(spark, str(output))
            if output
            else new_shared_folder(spark, "output")
        )
        if not output:
            _log.info("writing to %s", self.root.path)
        self.warehouse = self.root / "warehouse"
        self.reports = self.root / "reports"
        self.export = self.root / "export"
        self.tables = self.root / "tables"
        self.models = self.root / "models"
        self.progress = self.root / "progress"

    def table(self, name: str, *key: str) -> Table:
        """Return the warehouse table with the given name and key columns."""
        return Table(self.warehouse / name, key)

    def plant_table(self, spec: TableSpec) -> Table:
        """Return the warehouse table for a plant table spec."""
        return self.table(spec.name, spec.key)

    def finding(self, name: str) -> Table:
        """Return an audit findings table, stored outside the warehouse being audited."""
        return Table(self.root / "findings" / name)

    def reset(self, staged_versions: Iterable[TableVersion]) -> None:
        """Atomically publish the staged versions and drop all other non-monitor tables."""
        tables_to_drop = [
            name for name in self.table_names() if not name.startswith(LIVE_PREFIX)
        ]
        reset(self.warehouse, staged_versions, tables_to_drop)

    def overlay(self, plant: Plant) -> Plant:
        """Return the plant with source tables overridden by warehouse tables where they exist."""
        tables = {spec: self.plant_table(spec) for spec in PLANT_TABLES}
        overrides = {
            spec: table.read() for spec, table in tables.items() if table.exists()
        }
        return plant.with_tables(overrides, unique=True)

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        names = [name for name in self.warehouse.children() if not name.startswith("_")]
        return [name for name in names if self.table(name).exists()]

    def save_reports(self, *reports: Report) -> list[DataFrame]:
        """Overwrite each report as a single CSV file in its sort order, and read it back."""
        return run_concurrently(
            self.spark, [partial(self._save_report, report) for report in reports]
        )

    def _save_report(self, report: Report) -> DataFrame:
        df = report.rows.repartition(1)
        path = (self.reports / report.name).path
        sorted_df = df.sortWithinPartitions(*report.order) if report.order else df
        write_csv(sorted_df, path, split=False)
        return read_csv(self.spark, path, df.schema)
