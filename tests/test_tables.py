"""Tests for versioned tables and the directories that store table and temporary data."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from taktline.functions.frames import create_local_dataframe
from taktline.sources.folders import HadoopPath, materialize, new_shared_folder
from taktline.sources.tables import REJECTION_REASON, WriteMode, Table
from tests.factory import values


@pytest.fixture
def table(spark, output):
    return Table(HadoopPath(spark, output), ["id"])


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(
        spark, records, "id int, text string"
    )


def test_staged_version_is_not_visible_until_published(table, rows):
    staged_version = table.stage(rows((1, "a")), WriteMode.REPLACE)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert values(table.read(staged_version), "id") == [1]
    staged_version.publish()
    assert values(table.read(), "id") == [1]


def test_failed_write_preserves_previous_version(table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("text", F.raise_error("lost").cast("string"))
        )
    assert values(table.read(), "id", "text") == [(1, "a")]
    assert values(table.replace(rows((2, "b"))), "id", "text") == [(2, "b")]


def test_upsert_keeps_latest_record_and_supports_schema_evolution(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    table.upsert(rows((2, "c"), (3, "d")))
    table.append(rows((4, "e")))
    table.upsert(rows((3, None)).withColumn("note", F.lit("new")))
    assert values(table.read(), "id", "text", "note") == [
        (1, "a", None),
        (2, "c", None),
        (3, None, "new"),
        (4, "e", None),
    ]


def test_labeled_write_is_idempotent_after_unpublished_attempt(table, rows):
    table.stage(rows((1, "a")), WriteMode.APPEND, "batch-1")
    for _ in range(2):
        table.append(rows((1, "a")), "batch-1")
    assert values(table.read(), "id") == [1]


def test_quarantine_survives_compaction_but_not_replacement(table, rows):
    reason = F.when(F.col("id") < 0, "negative")
    table.replace(rows((-1, "bad"), (0, "kept")).withColumn(REJECTION_REASON, reason))
    for i in range(17):
        table.upsert(rows((1, str(i))))
    assert values(table.read(), "id", "text") == [(0, "kept"), (1, "16")]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert values(table.quarantine(), "id", REJECTION_REASON) == [(-1, "negative")]
    table.replace(rows().withColumn(REJECTION_REASON, reason))
    assert table.quarantine().isEmpty() and table.read().isEmpty()


def test_small_upserts_do_not_rewrite_large_table(table, rows):
    base_files = table.replace(
        rows(*[(key, "old") for key in range(1000)])
    ).inputFiles()
    for i in range(17):
        table.upsert(rows((i % 10, str(i))))
    updated_rows = values(table.read().filter("text != 'old'"), "id", "text")
    assert updated_rows == sorted((i % 10, str(i)) for i in range(7, 17))
    assert table.read().count() == 1000
    files = table.read().inputFiles()
    assert (
        set(base_files) < set(files)
        and len({path.rpartition("/")[0] for path in files}) == 3
    )


def test_small_appends_are_compacted(table, rows):
    table.append(rows(*[(key, "old") for key in range(100, 1000)]))
    for i in range(17):
        table.append(rows((i, "new")))
    assert values(table.read(), "id") == [*range(17), *range(100, 1000)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 4


def test_materialize_writes_to_shared_directory(spark):
    root = new_shared_folder(spark, "probe").path.rpartition("/")[0]
    materialized_df = materialize(spark.range(3))
    assert values(materialized_df, "id") == [0, 1, 2]
    assert all(root in path for path in materialized_df.inputFiles())


def test_cluster_does_not_fall_back_to_local_directory():
    def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_shared_folder(cluster_session, "probe").path.startswith(
        "hdfs:///shared/"
    )
    assert new_shared_folder(make_fake_session("local[2]", {}), "probe").path
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_shared_folder(make_fake_session("yarn", {}), "probe")
