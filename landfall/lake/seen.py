"""Deduplicate rows across batches, regardless of how late the duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.lake.reading import read_partitions
from landfall.storage import child_path, stage, stage_with_metrics

_STATE_PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates rows on `keys`. `part` is a partition value that duplicates share, such as a date or a bucket.

    Keys from earlier batches are stored partitioned by that value, and each batch reads only the partitions it
    touches. The partition expression must therefore stay the same for the lifetime of an output.
    """

    keys: Sequence[str]
    part: Column

    def first_arrivals(
        self, batch_df: DataFrame, base_path: str, staging_path: str, writer: str
    ) -> DataFrame:
        """Return one row for each key that `writer` has not yet written to `base_path`.

        The new keys are written under the batch's `staging_path`, so they are committed together with its rows.
        """
        state_dataset = f"_seen_{writer}"
        key = F.struct(*self.keys)
        partition_value = F.coalesce(self.part.cast("string"), F.lit("none"))
        deduped_df = batch_df.dropDuplicates(list(self.keys)).withColumn(
            _STATE_PARTITION_COLUMN, partition_value
        )
        staged_df, partitions = stage_with_metrics(
            deduped_df, F.array_join(F.collect_set(_STATE_PARTITION_COLUMN), ",")
        )
        state_schema = staged_df.select(key.alias("_key")).schema
        seen_df = read_partitions(
            batch_df.sparkSession,
            child_path(base_path, state_dataset),
            state_schema,
            _STATE_PARTITION_COLUMN,
            partitions.split(","),
        )
        new_df = (
            stage(staged_df.join(seen_df, key == F.col("_key"), "left_anti"))
            if seen_df.inputFiles()
            else staged_df
        )
        new_keys_df = new_df.select(key.alias("_key"), _STATE_PARTITION_COLUMN).hint(
            "rebalance", _STATE_PARTITION_COLUMN
        )
        new_keys_df.write.parquet(
            child_path(staging_path, state_dataset), partitionBy=_STATE_PARTITION_COLUMN
        )
        return new_df.drop(_STATE_PARTITION_COLUMN)
