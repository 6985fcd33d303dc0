"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Every write goes to a new numbered folder, which readers ignore until it has a commit marker::

    fact_defect/00000001-replace/section=accepted/month_id=202501/part-....parquet
    fact_defect/00000001-replace/section=quarantined/month_id=0/part-....parquet
    fact_defect/00000001-replace/_PUBLISHED
    fact_defect/00000002-upsert/...

Upserts are merge-on-read: only changed rows are stored, so write cost scales with the change
rather than the table. A full load swaps all tables atomically, using a single marker in the sibling
``_resets`` folder. Files are never overwritten or deleted. Concurrent writes to the same table are
not supported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktline.functions.dates import MONTH_ID, to_month_id
from taktline.functions.frames import union_all
from taktline.functions.joins import split_by_candidate_keys
from taktline.sources.folders import HadoopPath
from taktline.sources.schema import PARTITION_DATE_COLUMNS

# Rows where this column is non-null are routed to the table's quarantine.
REJECTION_REASON = "rejection_reason"
# The raw text of a malformed line, and the number of times a row occurred in the input.
RAW_LINE, N_COPIES = "raw_line", "n_copies"

_MAX_LIVE_CHANGES = 16
# Compaction rewrites the full table only when changed rows reach this fraction of it.
_REWRITE_FRACTION = 0.1


class WriteMode(StrEnum):
    """How a version is applied to earlier versions."""

    REPLACE = "replace"
    APPEND = "append"
    UPSERT = "upsert"
    # Compaction modes add no new data. They merge all appends (GATHER), all upserts (FOLD) or the
    # full table (COMPACT) into one version.
    GATHER = "gather"
    FOLD = "fold"
    COMPACT = "compact"


@dataclass(frozen=True)
class TableVersion:
    """A table version produced by a single write."""

    folder: HadoopPath
    mode: WriteMode
    label: str = ""

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(
            json.loads((self.folder / "_schema.json").read_text())
        )

    def written(self) -> DataFrame:
        """Read all rows in this version, both accepted and quarantined."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def publish(self) -> None:
        """Write the commit marker that makes this version visible to readers."""
        (self.folder / "_PUBLISHED").write_text()


def reset(
    warehouse: HadoopPath,
    staged_versions: Iterable[TableVersion],
    tables_to_drop: Iterable[str],
) -> None:
    """Atomically publish the staged replacements and drop the given tables."""
    start_versions = _read_start_versions(warehouse)
    start_versions |= {
        name: (warehouse / name).next_numbered().name for name in tables_to_drop
    }
    start_versions |= {
        version.folder.parent.name: version.folder.name for version in staged_versions
    }
    reset_folder = (warehouse / "_resets").next_numbered()
    (reset_folder / "starts.json").write_text(json.dumps(start_versions, indent=2))
    (reset_folder / "_PUBLISHED").write_text()


def _read_start_versions(warehouse: HadoopPath) -> dict[str, str]:
    """Return each table's start version as of the last reset. These are implicitly published."""
    for name in reversed((warehouse / "_resets").numbered_children()):
        reset_folder = warehouse / "_resets" / name
        if (reset_folder / "_PUBLISHED").exists():
            return json.loads((reset_folder / "starts.json").read_text())
    return {}


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored in a folder.

    ``key`` is the upsert key and the sort order within each file. IDs increase over time, so
    Parquet min/max statistics let ID and date range filters skip most of a file. The largest
    dated fact tables are also partitioned by month.
    """

    folder: HadoopPath
    key: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self._since(set(WriteMode)))

    def changes(self) -> list[TableVersion]:
        """Return the versions from the last replace onward, excluding compactions."""
        change_modes = (WriteMode.REPLACE, WriteMode.APPEND, WriteMode.UPSERT)
        return [
            version
            for version in self._since({WriteMode.REPLACE})
            if version.mode in change_modes
        ]

    def read(self, pending: TableVersion | None = None) -> DataFrame:
        """Read the current snapshot, treating ``pending`` as published if given."""
        return self.by_month(pending).drop(MONTH_ID)

    def by_month(self, pending: TableVersion | None = None) -> DataFrame:
        """Like :meth:`read`, but keep the ``month_id`` column for partition pruning."""
        base, upserts = self._live(pending)
        # Schema evolution: an upsert may add columns, which are null in earlier rows.
        schema = (upserts[-1] if upserts else base[0]).schema
        df = self._section(base, "accepted", schema)
        if upserts:
            changed_keys = self._section(upserts, "accepted", schema).select(*self.key)
            candidates, unaffected = split_by_candidate_keys(df, changed_keys)
            unmatched = candidates.join(changed_keys, list(self.key), "left_anti")
            df = (
                self._latest(upserts, schema)
                .unionByName(unmatched)
                .unionByName(unaffected)
            )
        return df.drop(REJECTION_REASON, RAW_LINE, N_COPIES)

    def quarantine(self) -> DataFrame:
        """Read the rows quarantined from the last replace onward, with their rejection reasons."""
        versions = self._existing(self.changes())
        return self._section(versions, "quarantined", versions[0].schema).drop(MONTH_ID)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Replace the table with ``rows`` and read it back. See :meth:`append` for ``label``."""
        self._write_once(rows, WriteMode.REPLACE, label)
        return self.read()

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows. Skip the write if ``label`` is already published, for idempotent retries."""
        self._write_once(rows, WriteMode.APPEND, label)
        self.compact_if_due()

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert rows, which must be unique by key. See :meth:`append` for ``label``."""
        self._write_once(rows, WriteMode.UPSERT, label)
        self.compact_if_due()

    def stage(self, rows: DataFrame, mode: WriteMode, label: str = "") -> TableVersion:
        """Write accepted and quarantined rows to a new, unpublished version in a single pass."""
        folder = self.folder.next_numbered(f"-{mode}-{label}" if label else f"-{mode}")
        is_rejected = (
            F.col(REJECTION_REASON).isNotNull()
            if REJECTION_REASON in rows.columns
            else F.lit(False)
        )
        partition_columns = {
            "section": F.when(is_rejected, "quarantined").otherwise("accepted")
        }
        if date_column := PARTITION_DATE_COLUMNS.get(self.folder.name):
            partition_columns[MONTH_ID] = F.when(is_rejected, 0).otherwise(
                to_month_id(date_column)
            )
        output_df = rows.withColumns(partition_columns)
        if self.key:
            output_df = output_df.sortWithinPartitions(*partition_columns, *self.key)
        output_df.write.partitionBy(*partition_columns).parquet(folder.path)
        (folder / "_schema.json").write_text(rows.drop(MONTH_ID).schema.json())
        return TableVersion(folder, mode, label)

    def compact_if_due(self) -> None:
        """Compact the deltas or the full table once enough versions accumulate to slow reads."""
        base, upserts = self._live()
        if max(len(base), len(upserts)) < _MAX_LIVE_CHANGES:
            return
        schema = (upserts[-1] if upserts else base[0]).schema
        if len(upserts) >= _MAX_LIVE_CHANGES:
            mode = WriteMode.FOLD
            changed_rows = self._latest(upserts, schema)
        else:
            mode = WriteMode.GATHER
            changed_rows = self._section(base[1:], "accepted", schema)
        if (
            changed_rows.count()
            < _REWRITE_FRACTION * self._section(base, "accepted", schema).count()
        ):
            self.stage(changed_rows, mode).publish()
        else:
            self.stage(self.read(), WriteMode.COMPACT).publish()

    def _write_once(self, rows: DataFrame, mode: WriteMode, label: str) -> None:
        if not (label and self._since(set(WriteMode), label=label)):
            self.stage(rows, mode, label).publish()

    def _live(
        self, pending: TableVersion | None = None
    ) -> tuple[list[TableVersion], list[TableVersion]]:
        """Return the snapshot's base versions, including appends, and the upserts to apply."""
        base, upserts = [], []
        for version in self._existing(
            self._since({WriteMode.REPLACE, WriteMode.COMPACT}, pending)
        ):
            if version.mode is WriteMode.FOLD:
                upserts = [version]
            elif version.mode is WriteMode.GATHER:
                base[1:] = [version]
            else:
                (upserts if version.mode is WriteMode.UPSERT else base).append(version)
        return base, upserts

    def _since(
        self,
        modes: set[WriteMode],
        pending: TableVersion | None = None,
        label: str | None = None,
    ) -> list[TableVersion]:
        """Return the visible versions, starting at the latest one whose mode is in ``modes``.

        If ``label`` is given, only versions with that label are considered.
        """
        start_version = _read_start_versions(self.folder.parent).get(
            self.folder.name, ""
        )
        visible = []
        for name in reversed(self.folder.numbered_children()):
            _, mode, *rest = name.split("-", 2)
            version = TableVersion(self.folder / name, WriteMode(mode), *rest)
            if name < start_version or label not in (None, version.label):
                continue
            if (
                version == pending
                or name == start_version
                or (version.folder / "_PUBLISHED").exists()
            ):
                visible.append(version)
                if version.mode in modes:
                    break
        return visible[::-1]

    def _existing(self, versions: list[TableVersion]) -> list[TableVersion]:
        if not versions:
            raise FileNotFoundError(
                f"no table has been published in {self.folder.path}"
            )
        return versions

    def _section(
        self, versions: list[TableVersion], name: str, schema: StructType
    ) -> DataFrame:
        folders = [version.folder / f"section={name}" for version in versions]
        paths = [folder.path for folder in folders if folder.exists()]
        spark = self.folder.spark
        if self.folder.name not in PARTITION_DATE_COLUMNS:
            return spark.read.schema(schema).parquet(*paths)
        # Partition discovery requires a single root path, so read each version separately.
        partitioned_schema = StructType([*schema]).add(MONTH_ID, "integer")
        roots = [[path] for path in paths]
        return union_all(
            spark.read.schema(partitioned_schema).parquet(*root)
            for root in roots or [[]]
        )

    def _latest(self, upserts: list[TableVersion], schema: StructType) -> DataFrame:
        """Return the latest row for each key across the given upserts."""
        deltas = [self._section([version], "accepted", schema) for version in upserts]
        if len(deltas) == 1:
            return deltas[0]
        combined = union_all(
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(deltas)
        )
        latest_row = F.max_by(F.struct(*deltas[0].columns), "_layer").alias("_row")
        return combined.groupBy(*self.key).agg(latest_row).select("_row.*")
