"""A hash-bucketed table for point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.lake.reading import read_partitions
from landfall.operators.joins import lookup_children
from landfall.storage import scratch_path

_BUCKET_COLUMN = "key_bucket"


class BucketedTable:
    """A copy of a table in scratch storage, partitioned by the hash bucket of `key`.

    A lookup reads at most one bucket per key, so it works best with many more buckets than keys per lookup.
    """

    def __init__(self, df: DataFrame, key: str, n_buckets: int) -> None:
        self.schema, self._key = df.schema, key
        self._path = scratch_path(df.sparkSession, "buckets")
        self._bucket = F.pmod(F.xxhash64(key), F.lit(n_buckets)).alias(_BUCKET_COLUMN)
        df.select("*", self._bucket).hint("rebalance", _BUCKET_COLUMN).write.parquet(
            self._path, partitionBy=_BUCKET_COLUMN
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows matching the given keys."""
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]
        candidates_df = read_partitions(
            keys_df.sparkSession, self._path, self.schema, _BUCKET_COLUMN, buckets
        )
        return lookup_children(keys_df, candidates_df, self._key)
