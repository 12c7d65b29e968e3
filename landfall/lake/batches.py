"""Exactly-once writes of numbered batches for restartable jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall.storage import Folder

_BATCH_LOG_DIR = "_batches"
_COMMIT_MARKER = ".committed"


class BatchLog:
    """Commits one writer's batches in order, alongside existing files in `<base>/<dataset>/<partition>/`.

    All datasets in a batch are written to a staging directory. The files are then moved into place, named by
    writer and batch ID, and committed with a single marker file. The library's readers skip uncommitted files.
    On restart, a partially staged batch is rewritten, while a fully staged one only moves its remaining files.
    Multiple writers may share a base path, provided each has a unique name and runs one job at a time.
    """

    def __init__(self, spark: SparkSession, base_path: str, writer: str) -> None:
        self._base = Folder(spark, base_path)
        self._writer = writer
        self._log = self._base / _BATCH_LOG_DIR / writer

    def next_number(self) -> int:
        """Return the last committed batch ID plus one, or 0 if nothing has been committed."""
        commit_markers = [
            name for name in self._log.names() if name.endswith(_COMMIT_MARKER)
        ]
        return (
            int(commit_markers[-1].removesuffix(_COMMIT_MARKER)) + 1
            if commit_markers
            else 0
        )

    def land_once(self, batch_id: int, write: Callable[[str], object]) -> None:
        """Write and commit a batch idempotently. The `write` callback receives the staging base path."""
        batch_name = _zero_pad(batch_id)
        if (self._log / (batch_name + _COMMIT_MARKER)).exists():
            return
        staging_dir = (self._log / batch_name).write_once(write)
        for dataset in staging_dir.names():
            for partition in (
                f"{dataset}/{folder}"
                for folder in (staging_dir / dataset).names()
                if "=" in folder
            ):
                for file_name in (staging_dir / partition).names():
                    target_name = f"{self._prefix()}{batch_name}-{file_name.removeprefix('part-')}"
                    (staging_dir / partition / file_name).move_to(
                        self._base / partition / target_name
                    )
        self._log.mark(batch_name + _COMMIT_MARKER)

    def finish_interrupted(self) -> None:
        """Commit the next batch if it was fully staged before an interruption, for jobs that cannot reproduce it."""
        batch_id = self.next_number()
        if (self._log / _zero_pad(batch_id)).finished_draft():
            self.land_once(batch_id, write=lambda _: None)

    def holds_back(self) -> Column:
        """Return a predicate matching files from batches that this writer has not committed as of this call."""
        file_name = F.col("_metadata.file_name")
        return file_name.startswith(self._prefix()) & (
            file_name >= self._prefix() + _zero_pad(self.next_number())
        )

    def _prefix(self) -> str:
        return f"part-{self._writer}."


def build_committed_files_filter(spark: SparkSession, dataset_path: str) -> Column:
    """Build a filter that excludes uncommitted files. Call this before listing the dataset's files."""
    base_path = dataset_path.rstrip("/").rpartition("/")[0] or "."
    is_committed = F.lit(True)
    for writer in (Folder(spark, base_path) / _BATCH_LOG_DIR).names():
        is_committed &= ~BatchLog(spark, base_path, writer).holds_back()
    return is_committed


def _zero_pad(number: int) -> str:
    return f"{number:012d}"
