"""Run monitors on a feed, writing each micro-batch to its table exactly once.

One query per table ingests the feed into the workspace journal, and each monitor is a streaming
query on that journal. Deduplication therefore runs once, regardless of the number of monitors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from taktline.functions.parallel import run_concurrently
from taktline.session import default_options, get_shuffle_partitions
from taktline.sources.folders import HadoopPath, materialized
from taktline.sources.plant import Plant
from taktline.sources.schema import TableSpec
from taktline.sources.tables import Table
from taktline.sources.workspace import Workspace
from taktline.streaming.feeds import Feed, Journal

# State grows with the number of cars, so keep it off-heap in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Monitor:
    """A streaming query definition and the warehouse table it maintains.

    ``track`` builds the query from a plant whose ``feeds`` are deduplicated streams. ``finish``
    transforms each resulting micro-batch into output rows, given a plant with the full journal and
    current snapshots of the other tables. Rows are upserted if ``key`` is set, otherwise appended.

    Spark rescans a micro-batch, without column pruning, each time it is used. ``shortlist``
    prefilters the batch to the rows ``finish`` needs, which are materialized in a single pass.
    """

    name: str
    feeds: tuple[TableSpec, ...]
    track: Callable[[Plant], DataFrame]
    finish: Callable[[DataFrame, Plant], DataFrame] = lambda batch, _: batch
    key: tuple[str, ...] = ()
    shortlist: Callable[[DataFrame, Plant], DataFrame] | None = None

    def table(self, workspace: Workspace) -> Table:
        return workspace.table(self.name, *self.key)

    def follow(
        self, plant: Plant, workspace: Workspace, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start streaming from the journal, resuming from the workspace checkpoint if present."""
        table = self.table(workspace)
        checkpoint = workspace.progress / self.name
        if table.exists() and not checkpoint.exists():
            raise FileNotFoundError(
                f"{self.name} cannot resume without {checkpoint.path}"
            )
        journal = get_journal(workspace)
        monitoring = plant.settings.monitoring

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            journal_tables = {spec: journal.history(spec) for spec in self.feeds}
            try:
                if self.key:
                    # State is only committed once the batch is fully consumed, even on a retry.
                    batch.persist().count()
                current_plant = plant.reopened().with_tables(
                    journal_tables, unique=True
                )
                with self._needed_rows(batch, current_plant) as input_df:
                    output_df = self.finish(input_df, current_plant)
                    (table.upsert if self.key else table.append)(
                        output_df, f"batch{batch_id}"
                    )
            finally:
                batch.unpersist()

        files_per_batch = monitoring.max_files_per_batch
        if not trigger_interval:
            backlog = max(
                len(journal.history(spec).inputFiles()) for spec in self.feeds
            )
            files_per_batch = min(
                files_per_batch,
                math.ceil(max(backlog, 1) / monitoring.backfill_batches),
            )
        streams = {spec: journal.stream(spec, files_per_batch) for spec in self.feeds}
        writer = self.track(plant.with_tables(streams, unique=True)).writeStream
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(plant.spark))
        }
        with default_options(plant.spark, _STATE_STORE_CONFIG | shuffle_config):
            return _start_query(
                writer.outputMode("update").foreachBatch(write_batch),
                checkpoint,
                trigger_interval,
            )

    def _needed_rows(
        self, batch: DataFrame, plant: Plant
    ) -> AbstractContextManager[DataFrame]:
        return (
            materialized(self.shortlist(batch, plant))
            if self.shortlist
            else nullcontext(batch)
        )


def get_journal(workspace: Workspace) -> Journal:
    return Journal(workspace.root / "journal")


def start_monitors(
    monitors: Sequence[Monitor],
    plant: Plant,
    feed: Feed,
    workspace: Workspace,
    trigger_interval: str,
) -> list[StreamingQuery]:
    """Start the monitors with a trigger interval such as ``"1 minute"``. They run until stopped.

    The journal supports a single writer, so start all of a workspace's monitors in one call.
    """
    ingest_queries = [
        start_journal_ingest(spec, plant, feed, workspace, trigger_interval)
        for spec in _get_feed_tables(monitors)
    ]
    return ingest_queries + [
        monitor.follow(plant, workspace, trigger_interval) for monitor in monitors
    ]


def process_available_files(
    monitors: Sequence[Monitor], plant: Plant, feed: Feed, workspace: Workspace
) -> None:
    """Process all files that have arrived since the last run, then stop."""
    _await_queries(
        plant,
        [
            start_journal_ingest(spec, plant, feed, workspace)
            for spec in _get_feed_tables(monitors)
        ],
    )
    _await_queries(plant, [monitor.follow(plant, workspace) for monitor in monitors])


def start_journal_ingest(
    table: TableSpec,
    plant: Plant,
    feed: Feed,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that reads a table's files in place and ingests them into the journal."""
    journal = get_journal(workspace)
    stream = feed.stream(table, plant.settings.monitoring.max_files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda batch, _: journal.add(table, batch))
    checkpoint = _resolve_checkpoint(
        feed.listing(table), workspace.progress / "journal" / table.name
    )
    return _start_query(writer, checkpoint, trigger_interval)


def _resolve_checkpoint(files: DataFrame, checkpoint_root: HadoopPath) -> HadoopPath:
    """Return the latest checkpoint path, or a new one if a tracked file was modified or deleted.

    Spark tracks files by path only. Reprocessing unchanged files takes time but adds no duplicates.
    """
    folder = checkpoint_root / max(
        checkpoint_root.numbered_children(),
        default=checkpoint_root.next_numbered().name,
    )
    manifest = Table(folder / "files")
    if (
        manifest.exists()
        and not manifest.read().join(files, files.columns, "left_anti").isEmpty()
    ):
        folder = checkpoint_root.next_numbered()
    Table(folder / "files").replace(files)
    return folder / "checkpoint"


def _get_feed_tables(monitors: Sequence[Monitor]) -> list[TableSpec]:
    return list(dict.fromkeys(spec for monitor in monitors for spec in monitor.feeds))


def _start_query(
    writer: DataStreamWriter, checkpoint: HadoopPath, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)


def _await_queries(plant: Plant, queries: Sequence[StreamingQuery]) -> None:
    run_concurrently(plant.spark, [query.awaitTermination for query in queries])
