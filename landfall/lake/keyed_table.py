"""A merge-on-read Parquet table with one row per key, updated through upserts."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.text import quoted
from landfall.operators.versions import Keep, dedup_by_key
from landfall.storage import DONE_MARKER, Folder, as_schema, create_empty_df

# A version is a snapshot (`full`), the compacted deltas since the last snapshot (`changes`), or one delta (`load`).
_VERSION = re.compile(r"\d{10}\.(full|changes|load)")


class KeyedTable:
    """Keeps the row with the greatest (or least) `order` values for each key across all merged loads.

    Precedence depends only on row values, so merges are idempotent and independent of load order.

    Each write creates a version directory committed by a marker, so an interrupted write leaves the previous
    state readable. Loads are stored as deltas on top of the last snapshot and compacted when their count exceeds
    `max_loads`. The table is rewritten only when the deltas reach `rewrite_share` of the snapshot's size, so merge
    cost scales with load size rather than table size. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        keep: Keep = "greatest",
        rewrite_share: float = 0.5,
        max_loads: int = 50,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = as_schema(schema)
        self._keys = keys
        self._order = order
        self._keep = keep
        self._rewrite_share = rewrite_share
        self._max_loads = max_loads

    def read(self) -> DataFrame:
        """Return the current state of the table. Later merges do not affect the returned DataFrame."""
        return self._read(self._current())

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert rows: insert new keys and replace stored rows when the incoming row takes precedence."""
        self._write(self._winners(updates_df), "load" if self._current() else "full")
        snapshot, *deltas = self._current()
        if not deltas:
            return
        if self._size_bytes(deltas) >= self._rewrite_share * self._size_bytes(
            [snapshot]
        ):
            self.replace(self.read())
        elif len(deltas) > self._max_loads:
            self._write(self._read(deltas), "changes")

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, which must have unique keys."""
        self._write(df, "full")

    def superseded(self) -> list[str]:
        """Return the paths of versions needed only by earlier readers, for a retention policy to expire."""
        return [
            (self._folder / name).path
            for name in sorted(set(self._versions()) - set(self._current()))
        ]

    def _versions(self) -> list[str]:
        return [
            name.removesuffix(DONE_MARKER)
            for name in self._folder.names()
            if _VERSION.match(name) and DONE_MARKER in name
        ]

    def _current(self) -> list[str]:
        """Return the active versions, starting with the latest snapshot."""
        active_versions: list[str] = []
        for name in self._versions():
            retained_by_type = {
                "full": [],
                "changes": active_versions[:1],
                "load": active_versions,
            }
            active_versions = [*retained_by_type[name.partition(".")[2]], name]
        return active_versions

    def _size_bytes(self, versions: Sequence[str]) -> int:
        return sum((self._folder / name).size_bytes() for name in versions)

    def _winners(self, df: DataFrame) -> DataFrame:
        return dedup_by_key(
            df.select(*map(quoted, self._schema.names)),
            self._keys,
            self._order,
            self._keep,
        )

    def _read(self, versions: Sequence[str]) -> DataFrame:
        if not versions:
            return create_empty_df(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *((self._folder / name).path for name in versions)
        )
        return df if len(versions) == 1 else self._winners(df)

    def _write(self, df: DataFrame, version_type: str) -> None:
        version_numbers = (
            int(name.partition(".")[0])
            for name in self._folder.names()
            if _VERSION.match(name)
        )
        version = f"{max(version_numbers, default=0) + 1:010d}.{version_type}"
        df.write.parquet((self._folder / version).path)
        self._folder.mark(version + DONE_MARKER)
