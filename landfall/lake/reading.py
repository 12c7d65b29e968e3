"""Readers for landed datasets. Uncommitted batches are excluded."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.json import append_fields
from landfall.functions.text import quoted
from landfall.lake.batches import build_committed_files_filter
from landfall.lake.landing import PARTITION_COLUMN, check_format
from landfall.lake.records import CUSTOM_FIELDS, LANDING_COLUMNS
from landfall.operators.schemas import RAW_RECORD, union_slices
from landfall.storage import Folder, as_schema, child_path, create_empty_df

# Spark includes the same UUID in the name of every file produced by a single write.
_WRITE_ID = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def read_landed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    output_format: str = "parquet",
) -> DataFrame:
    """Read a dataset with the given schema. Missing columns are null; a missing path returns an empty DataFrame."""
    check_format(output_format)
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    is_committed = build_committed_files_filter(spark, path)
    df = spark.read.load(path, format=output_format, schema=schema).filter(is_committed)
    return df.select(*map(quoted, as_schema(schema).names))


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable
) -> DataFrame:
    """Read the given Parquet partitions, omitting the partition column. Files in other partitions are not listed."""
    is_committed = build_committed_files_filter(spark, path)
    partitions = sorted(
        {f"{column}={value}" for value in values}.intersection(
            Folder(spark, path).names()
        )
    )
    if not partitions:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(*(child_path(path, name) for name in partitions))
        .filter(is_committed)
    )


def read_with_schema_drift(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a Parquet dataset whose columns and types vary between batches.

    Spark's schema merging fails on the first type conflict. Instead, executors read one footer per write, writes
    with the same schema are read together, and each column's type is widened to fit all of its values.
    """
    is_committed = build_committed_files_filter(spark, path)
    schema_groups = (
        _group_writes_by_schema(spark, path, is_committed)
        if Folder(spark, path).exists()
        else []
    )
    if not schema_groups:
        return create_empty_df(
            spark, f"ingest_ts_utc timestamp_ltz, {PARTITION_COLUMN} date"
        )

    def read_schema_group(sample_path: str, write_ids: list[str]) -> DataFrame:
        df = spark.read.schema(spark.read.parquet(sample_path).schema).parquet(path)
        return df.filter(is_committed & _extract_write_id().isin(write_ids))

    return union_slices(*(read_schema_group(*group) for group in schema_groups))


def to_json_payloads(df: DataFrame) -> DataFrame:
    """Serialize a typed dataset's fields into the JSON `payload` column that the curation and audit jobs expect."""
    fields = sorted(
        name
        for name in df.columns
        if name not in (*LANDING_COLUMNS, RAW_RECORD, CUSTOM_FIELDS)
    )
    payload = F.to_json(F.struct(*map(quoted, fields)))
    if RAW_RECORD in df.columns:
        payload = F.coalesce(RAW_RECORD, payload)
    if CUSTOM_FIELDS in df.columns:
        entries = f"transform(map_entries({CUSTOM_FIELDS}), f -> btrim(to_json(array(f.key)), '[]') || ':' || f.value)"
        payload = F.coalesce(
            append_fields(
                payload, F.expr(f"'{{' || array_join({entries}, ',') || '}}'")
            ),
            payload,
        )
    return df.select(
        "org_id", "ingest_ts_utc", PARTITION_COLUMN, payload.alias("payload")
    )


def count_rows_per_file(
    spark: SparkSession, path: str, output_format: str = "parquet"
) -> DataFrame:
    """Return the partition and row count (`n_rows`) of each data `file` in a dataset."""
    df = read_landed(spark, path, f"{PARTITION_COLUMN} date", output_format).withColumn(
        "file", F.input_file_name()
    )
    return df.groupBy(PARTITION_COLUMN, "file").agg(F.count("*").alias("n_rows"))


def count_rows_per_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(PARTITION_COLUMN).agg(F.count("*").alias(count_column))


def _extract_write_id() -> Column:
    """Extract the write UUID from the file name, falling back to the file path. Files with one ID share a schema."""
    return F.coalesce(
        F.regexp_substr("_metadata.file_name", F.lit(_WRITE_ID)), "_metadata.file_path"
    )


def _group_writes_by_schema(
    spark: SparkSession, path: str, file_filter: Column
) -> list[tuple[str, list[str]]]:
    """Return a sample file path and the write IDs for each distinct schema in a dataset."""

    def read_footer_schemas(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = (
                FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                for uri in batch["uri"].to_pylist()
            )
            schemas = [
                str(pa.struct(pq.read_schema(file_path, filesystem=fs)))
                for fs, file_path in locations
            ]
            yield batch.append_column("shape", pa.array(schemas, pa.string()))

    # The content column is not selected, so Spark lists the files without reading them.
    files_df = spark.read.format("binaryFile").load(path).filter(file_filter)
    files_df = files_df.select(
        _extract_write_id().alias("write"),
        "path",
        F.col("_metadata.file_path").alias("uri"),
    )
    writes_df = files_df.groupBy("write").agg(
        F.min("path").alias("path"), F.min("uri").alias("uri")
    )
    schemas_df = writes_df.mapInArrow(
        read_footer_schemas, "write string, path string, uri string, shape string"
    )
    return sorted(
        schemas_df.groupBy("shape")
        .agg(F.min("path"), F.collect_list("write"))
        .drop("shape")
        .collect()
    )
