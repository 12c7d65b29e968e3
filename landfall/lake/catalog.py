"""External tables for querying landed datasets with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import to_sql_literal
from landfall.lake.landing import PARTITION_COLUMN, check_format
from landfall.storage import Folder


def create_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema_ddl: str,
    output_format: str = "parquet",
) -> None:
    """Create an external table if it does not exist. Columns omitted from the schema remain in the files.

    `schema_ddl` is a column list such as `"lead_id string, _type string"`. The table is empty until its partitions
    are discovered, and dropping it keeps the files. Batch files are visible once moved into place, before commit.
    """
    check_format(output_format)
    folder = Folder(spark, path)
    folder.make()
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER({to_sql_literal(name)}) ({schema_ddl})
            USING {output_format} PARTITIONED BY ({PARTITION_COLUMN} date) LOCATION {to_sql_literal(folder.uri())}"""
    )


def discover_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Register a table's missing partitions in the catalog and return all of its registered partitions."""
    spark.catalog.recoverPartitions(name)
    partitions_df = spark.sql(f"SHOW PARTITIONS IDENTIFIER({to_sql_literal(name)})")
    partition_date = F.regexp_extract(
        "partition", f"{PARTITION_COLUMN}=([^/]+)", 1
    ).try_cast("date")
    return partitions_df.select(
        partition_date.alias(PARTITION_COLUMN),
        F.col("partition").alias("partition_name"),
    )
