"""Path helpers for Hadoop-compatible file systems, and scratch space on shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from taktline.functions.parallel import run_concurrently
from taktline.session import is_local_mode

_DIGITS = 8


@dataclass(frozen=True)
class HadoopPath:
    """A path on a Hadoop file system, used for marker files and directory listings."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self.spark, self.path.rstrip("/").removesuffix(self.name) or "."
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).isFile()

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def numbered_children(self) -> list[str]:
        """Return the entry names prefixed with a sequence number, oldest first."""
        return [name for name in self.children() if name[:_DIGITS].isdigit()]

    def next_numbered(self, suffix: str = "") -> HadoopPath:
        """Return a child path prefixed with the next sequence number."""
        used_numbers = [int(name[:_DIGITS]) for name in self.numbered_children()]
        return self / f"{max(used_numbers, default=0) + 1:0{_DIGITS}d}{suffix}"

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def write_text(self, text: str = "") -> None:
        file_system, path = self._resolve()
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def new_shared_folder(spark: SparkSession, purpose: str) -> HadoopPath:
    """A path that nobody has used, under ``spark.checkpoint.dir``, which all executors can see."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        root = _single_machine_root()
    return HadoopPath(spark, root) / f"taktline-{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession) -> HadoopPath:
    """Create a shared folder that is deleted when the application exits."""
    folder = new_shared_folder(spark, "scratch")
    folder.make_folder()
    file_system, path = folder._resolve()
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, for reuse across actions.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size stats.
    """
    folder = new_scratch_folder(rows.sparkSession) / "rows"
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so that streams do not accumulate tables."""
    folder = new_shared_folder(rows.sparkSession, "scratch")
    try:
        rows.write.parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        file_system, path = folder._resolve()
        file_system.delete(path, True)


@cache
def _single_machine_root() -> str:
    return tempfile.mkdtemp(prefix="taktline-")
