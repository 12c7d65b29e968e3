"""Helpers for running operator code on executors and materializing intermediate results."""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import run_bounds, run_start_mask
from landfall.session import using_settings
from landfall.storage import stage, stage_with_metrics

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SHARDS_PER_PARTITION = 4

PACKET_SCHEMA = "cell long, packet binary"


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    with using_settings(df.sparkSession, _STEP_SETTINGS):
        return stage(df)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` like `settle` and count its rows, or only those matching `condition` if given."""
    with using_settings(df.sparkSession, _STEP_SETTINGS):
        return stage_with_metrics(
            df, F.count("*") if condition is None else F.count_if(condition)
        )


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` only once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: function(x))[0]


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` without requiring this library to be installed on the executors."""
    _register_pickle_by_value()
    return df.mapInArrow(_with_memory_release(function), schema)


def map_column(
    column: Column,
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
) -> Column:
    """Apply an Arrow UDF to one column, pickled by value as in `map_batches`. Other columns stay in the JVM."""
    _register_pickle_by_value()

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_release(function)(arrays)

    return F.arrow_udf(apply, return_type)(column)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` without requiring this library to be installed on the executors.

    Each group is loaded fully into memory, so the grouping keys must bound its size.
    """
    _register_pickle_by_value()
    return df.groupBy(*keys).applyInArrow(lambda group: function(group), schema)


def count_shards(df: DataFrame, n_records: int, records_per_shard: int) -> int:
    """Return a shard count high enough to respect `records_per_shard` and hash evenly across shuffle partitions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(n_records / records_per_shard), _SHARDS_PER_PARTITION * n_partitions
    )


@dataclass(frozen=True)
class PackedShuffle:
    """Groups fixed-width records by their `shard` field, packing thousands of them into each Spark row.

    One Spark row per token would take several times the size of the corpus. Instead, each packet stores its records
    in a byte-transposed layout so that shuffle compression can remove the redundancy. A task writes to at most
    `fan_out` destinations; higher shard counts use additional shuffle rounds, which keeps the packets full.
    """

    record: np.dtype
    n_shards: int
    fan_out: int = 4096

    def pack(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows matching `PACKET_SCHEMA`."""
        return self._pack(records, self._spans()[0])

    def reduce(
        self,
        packets_df: DataFrame,
        function: Callable[[np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply a function to all records of each shard."""
        for span in self._spans()[1:]:
            packets_df = map_groups(
                packets_df,
                ["cell"],
                lambda group, span=span: pa.table(
                    self._pack(self._unpack(group), span)
                ),
                PACKET_SCHEMA,
            )
        return map_groups(
            packets_df, ["cell"], lambda group: function(self._unpack(group)), schema
        )

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards that share a packet in each shuffle round."""
        spans = [1]
        while spans[0] * self.fan_out < self.n_shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(self, records: np.ndarray, span: int) -> pa.RecordBatch:
        # There are at most `fan_out` consecutive destinations, so the low bits are enough to distinguish them.
        destinations = (records["shard"] // span).astype(np.uint16)
        order = np.argsort(destinations, kind="stable")
        record_bytes = records.view(np.uint8).reshape(
            len(records), self.record.itemsize
        )[order]
        keys, packets = [], []
        for start, stop in zip(*run_bounds(run_start_mask(destinations[order]))):
            # Salt each group of `span` shards across as many keys. A content-based salt keeps retries deterministic.
            salt = int(record_bytes[start:stop].sum()) % span if span > 1 else 0
            keys.append(int(records["shard"][order[start]]) // span * span + salt)
            packets.append(record_bytes[start:stop].T.tobytes())
        return pa.record_batch(
            {
                "cell": pa.array(keys, pa.int64()),
                "packet": pa.array(packets, pa.binary()),
            }
        )

    def _unpack(self, group: pa.Table) -> np.ndarray:
        record_size = self.record.itemsize
        columns = [
            np.frombuffer(packet, np.uint8).reshape(record_size, -1)
            for packet in group["packet"].to_pylist()
        ]
        return np.ascontiguousarray(np.hstack(columns).T).view(self.record).ravel()


def _register_pickle_by_value() -> None:
    cloudpickle.register_pickle_by_value(sys.modules["landfall"])


def _with_memory_release(
    function: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task function to release unused memory when done, so idle workers do not hold it during later stages."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        with suppress(AttributeError, OSError, TypeError):
            ctypes.CDLL(None).malloc_trim(0)

    return wrapper
