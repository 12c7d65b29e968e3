"""Overwriting selected partitions of a dataset while leaving the others unchanged."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from landfall.lake.landing import PARTITION_COLUMN, append_by_date
from landfall.lake.reading import read_landed
from landfall.storage import ScratchFolder


@dataclass(frozen=True)
class PartitionRewrite:
    """A planned partition overwrite that has not been applied yet.

    Attributes:
        days: the partition dates to overwrite, mapped to their new row counts, which may be 0.
        rows: the complete new contents of those partitions.
        report: a summary of the changes to each partition.
    """

    days: Mapping[date, int]
    rows: DataFrame
    report: DataFrame


class WorkingDataset:
    """A date-partitioned Parquet dataset in a new scratch directory, to which rewrites can be applied.

    Overwriting a partition deletes its files, and the library only deletes files it has just written
    itself. To update an existing dataset, its owner overwrites `days` with `rows` in the same way.
    """

    def __init__(self, df: DataFrame, label: str) -> None:
        self._folder = ScratchFolder(df.sparkSession, label)
        self._schema = df.schema
        append_by_date(df, self._folder.path)

    def read(self) -> DataFrame:
        return read_landed(self._folder.spark, self._folder.path, self._schema)

    def apply(self, rewrite: PartitionRewrite) -> None:
        """Write all new files before deleting the old ones, so a task failure or interruption cannot lose data."""
        partitions = [f"{PARTITION_COLUMN}={day.isoformat()}" for day in rewrite.days]
        old_files = [
            (partition, name)
            for partition in partitions
            for name in (self._folder / partition).names()
        ]
        if any(rewrite.days.values()):
            append_by_date(rewrite.rows, self._folder.path)
        for partition, name in old_files:
            self._folder.remove_file(partition, name)
