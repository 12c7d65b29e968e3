"""Folders on shared storage, and staging tables that truncate a job's lineage.

Scratch data is stored under `spark.checkpoint.dir`, so it survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# Suffix of a commit marker file, written last to signal that the output with the same name is complete.
DONE_MARKER = ".done"

_scoped_staging_paths: ContextVar[list[str]] = ContextVar("stages_of_block")


@dataclass(frozen=True)
class Folder:
    """A folder on any file system that Spark can write to. It exposes no delete operations."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, child_path(self.path, name))

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = _get_hadoop_fs_and_path(self.spark, self.path)
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = _get_hadoop_fs_and_path(self.spark, self.path)
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = _get_hadoop_fs_and_path(self.spark, self.path)
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size_bytes(self) -> int:
        fs, path = _get_hadoop_fs_and_path(self.spark, self.path)
        return fs.getContentSummary(path).getLength()

    def make(self) -> None:
        fs, path = _get_hadoop_fs_and_path(self.spark, self.path)
        fs.mkdirs(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder. Unlike a folder rename, this is atomic on every store."""
        fs, path = _get_hadoop_fs_and_path(self.spark, child_path(self.path, name))
        fs.create(path).close()

    def finished_draft(self) -> Folder | None:
        """Return the subfolder committed by `write_once`, or None if there is none."""
        return next(
            (
                self / name.removesuffix(DONE_MARKER)
                for name in self.names()
                if name.endswith(DONE_MARKER)
            ),
            None,
        )

    def write_once(self, write_fn: Callable[[str], object]) -> Folder:
        """Return the committed subfolder, writing it with `write_fn` unless an earlier run already committed one."""
        if committed := self.finished_draft():
            return committed
        draft_name = unique_name("draft")
        write_fn((self / draft_name).path)
        self.mark(draft_name + DONE_MARKER)
        return self / draft_name

    def move_to(self, target: Folder) -> None:
        """Rename this folder or file to `target`. Skipped if the target exists, so retries are idempotent."""
        fs, source = _get_hadoop_fs_and_path(self.spark, self.path)
        _, destination = _get_hadoop_fs_and_path(self.spark, target.path)
        if fs.exists(destination):
            return
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ScratchFolder(Folder):
    """A new scratch folder. The current run writes all of its contents, so it can safely delete them."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, scratch_path(spark, label))

    def remove_file(self, subfolder: str, name: str) -> None:
        fs, path = _get_hadoop_fs_and_path(self.spark, (self / subfolder / name).path)
        fs.delete(path, False)


def child_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return child_path(_scratch_root(spark), unique_name(label))


def as_schema(schema: StructType | str) -> StructType:
    """Convert a StructType or DDL string to a schema with all fields nullable, as when read from files."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids starting Python workers when it is read."""
    spark_schema = as_schema(schema)
    row_dicts = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_small_df(spark, [], schema)


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame to scratch storage and read it back.

    This avoids recomputation downstream, keeps the rows stable after executor loss, and gives Spark accurate
    size statistics for choosing a join strategy. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scoped_staging_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Stage a DataFrame and return it, followed by the aggregate `metrics` observed during the write."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(metrics))]
    staged = stage(
        df.observe(
            observation, *(metric.alias(name) for metric, name in zip(metrics, names))
        )
    )
    return staged, *map(observation.get.get, names)


def read_staged_tables(staged_dfs: Sequence[DataFrame]) -> DataFrame:
    """Read staged tables that share a schema in a single scan, so the query plan does not grow with their number."""
    folders = sorted(
        {
            unquote(file).rpartition("/")[0]
            for df in staged_dfs
            for file in df.inputFiles()
        }
    )
    return (
        staged_dfs[0].sparkSession.read.schema(staged_dfs[0].schema).parquet(*folders)
    )


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this context on exit, to limit scratch usage in long-running jobs."""
    staged_paths: list[str] = []
    token = _scoped_staging_paths.set(staged_paths)
    try:
        yield
    finally:
        _scoped_staging_paths.reset(token)
        for fs, hadoop_path in (
            _get_hadoop_fs_and_path(spark, path) for path in staged_paths
        ):
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `path` via the JVM, since PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
