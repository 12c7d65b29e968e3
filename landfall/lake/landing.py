"""Appending rows to datasets partitioned as `<base>/<dataset>/ingest_date=YYYY-MM-DD/`."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from landfall.functions.times import as_utc, utc_date
from landfall.storage import Folder, child_path

PARTITION_COLUMN = "ingest_date"

# By default Spark's JSON writer omits null fields, truncates timestamps to milliseconds and uses the session time zone.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    },
}

# Default maximum rows per file for each dataset.
FILE_ROW_LIMITS = {"activities": 10_000, "leads": 1_000}

# Target number of full files per task in a row-limited write; only a task's last file is partially filled.
_FILES_PER_TASK = 8

log = logging.getLogger(__name__)


def check_format(output_format: str) -> None:
    if output_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"output_format must be {' or '.join(FORMAT_OPTIONS)}, not {output_format!r}"
        )


def stamp_ingest(df: DataFrame, instant: datetime | Column) -> DataFrame:
    """Add `ingest_ts_utc` and its UTC date `ingest_date`, overwriting existing columns with those names."""
    ingest_ts = F.lit(as_utc(instant)) if isinstance(instant, datetime) else instant
    return df.withColumns(
        {"ingest_ts_utc": ingest_ts, PARTITION_COLUMN: utc_date(ingest_ts)}
    )


def land(
    df: DataFrame,
    path: str,
    output_format: str = "parquet",
    max_rows_per_file: int | None = None,
) -> int:
    """Append rows without a shuffle and return the row count.

    `df` must have the columns added by `stamp_ingest`. Empty input writes no data and creates no directory.
    """
    check_format(output_format)
    if not Folder(df.sparkSession, path).exists() and df.isEmpty():
        return 0
    return append(df, path, output_format, max_rows_per_file)


def append_by_date(df: DataFrame, path: str, output_format: str = "parquet") -> int:
    """Append rows spanning many date partitions and return the row count.

    Rows are rebalanced by date first; otherwise every task would write a small file into every partition.
    Adaptive query execution splits partitions that are too large for one task.
    """
    check_format(output_format)
    return append(df.hint("rebalance", PARTITION_COLUMN), path, output_format)


def append_with_file_row_limit(
    df: DataFrame, path: str, max_rows: int, output_format: str = "parquet"
) -> int:
    """Append rows with at most `max_rows` per file, writing at most twice the minimum number of files per date."""
    check_format(output_format)
    if max_rows <= 0:
        raise ValueError(f"max_rows must be above 0, not {max_rows}")
    writer_counts_df = df.groupBy(PARTITION_COLUMN).agg(
        F.ceil(F.count("*") / (max_rows * _FILES_PER_TASK)).alias("_writers")
    )
    # Salting with the input partition ID spreads even duplicate rows and, unlike a random salt, is stable on retry.
    salted_df = df.withColumn(
        "_salt", F.xxhash64(F.spark_partition_id(), F.struct("*"))
    )
    repartitioned_df = (
        # The broadcast table has one row per calendar day.
        salted_df.join(F.broadcast(writer_counts_df), PARTITION_COLUMN, "left")
        .repartition(PARTITION_COLUMN, F.pmod("_salt", "_writers"))
        .drop("_salt", "_writers")
    )
    return append(repartitioned_df, path, output_format, max_rows)


def append_datasets(
    datasets: Mapping[str, DataFrame],
    base_path: str,
    output_format: str = "parquet",
    max_rows_per_file: int | None = None,
) -> dict[str, int]:
    """Append each DataFrame to its named dataset with a per-file row limit, and return the row count per dataset.

    Each DataFrame must have the columns added by `stamp_ingest`.
    """
    check_format(output_format)
    return {
        name: land(
            df,
            child_path(base_path, name),
            output_format,
            max_rows_per_file or FILE_ROW_LIMITS.get(name),
        )
        for name, df in datasets.items()
    }


def append(
    df: DataFrame,
    path: str,
    output_format: str = "parquet",
    max_rows_per_file: int | None = None,
) -> int:
    """Append and count rows in a single pass. Unlike `land`, this may create a directory with no data files."""
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **FORMAT_OPTIONS.get(output_format, {})
    )
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.save(path, format=output_format, mode="append", partitionBy=PARTITION_COLUMN)
    log.info("appended %d rows to %s", observation.get["rows"], path)
    return observation.get["rows"]
