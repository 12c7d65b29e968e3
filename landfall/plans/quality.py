"""Data quality checks: field profiling, schema drift detection and validation against field specs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.json import count_field_types
from landfall.operators.joins import lookup_join
from landfall.operators.schemas import JSON_FIELD, infer_records
from landfall.storage import create_small_df, stage


def union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union landed tables, adding a `dataset` column that identifies each row's source."""
    tagged_dfs = (
        df.select(F.lit(name).alias("dataset"), "*") for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def write_typed_table(records: DataFrame, path: str) -> DataFrame:
    """Write all orgs' JSON `record`s to one typed table and return each field's column type and counts.

    Fields that contain only empty objects have no inferable type and are omitted from the result.
    """
    spark = records.sparkSession
    records = stage(records.select("org_id", F.col("record").alias("__record__")))
    infer_records(records, "__record__").drop("__record__").write.parquet(path)
    inferred_columns = [
        column
        for column in spark.read.parquet(path).schema
        if JSON_FIELD in column.metadata
    ]
    field_types = [
        (
            column.metadata[JSON_FIELD],
            column.dataType.typeName().replace("long", "bigint"),
        )
        for column in inferred_columns
    ]

    n_rows = F.col("n_rows")
    json_type = F.nullif("json_type", F.lit("null"))
    field_stats = (
        count_field_types(records, "__record__", [])
        .groupBy("field_name")
        .agg(
            F.sum(n_rows).alias("n_present"),
            F.sum(F.when(json_type.isNotNull(), n_rows).otherwise(0)).alias("n_filled"),
            F.bool_and(json_type == "object").alias("only_objects"),
        )
    )
    profile = create_small_df(
        spark, field_types, "field_name string, column_kind string"
    ).join(field_stats, "field_name")
    return profile.filter("only_objects IS NOT TRUE OR column_kind = 'struct'").drop(
        "only_objects"
    )


def detect_schema_drift(landed: DataFrame) -> DataFrame:
    """Report counts and JSON types per `dataset`, day and field, flagging type changes since the field was last seen."""
    is_null = F.col("json_type") == "null"
    daily_stats = (
        count_field_types(landed, "payload", ["dataset", "ingest_date"])
        .dropna(subset=["field_name"])
        .groupBy("dataset", "ingest_date", "field_name")
        .agg(
            F.sum("n_rows").alias("n_present"),
            F.sum(F.when(is_null, F.col("n_rows")).otherwise(0)).alias("n_null"),
            F.array_join(
                F.sort_array(F.collect_set(F.when(~is_null, F.col("json_type")))), ","
            ).alias("json_types"),
        )
    )
    previous_types = F.lag("json_types").over(
        Window.partitionBy("dataset", "field_name").orderBy("ingest_date")
    )
    drift = (
        F.when(previous_types.isNull(), "first")
        .when(previous_types != F.col("json_types"), "changed")
        .otherwise("same")
    )
    return daily_stats.withColumn("drift", drift)


def count_spec_violations(landed: DataFrame, specs: DataFrame) -> DataFrame:
    """Count rows per `dataset`, field and violation type (not_json, missing, wrong_type or undeclared).

    The rules are evaluated on daily counts of fields and types rather than on individual rows.
    """
    group_keys = ["dataset", "org_id", "ingest_date"]
    type_counts = stage(count_field_types(landed, "payload", group_keys))
    is_populated = "json_type != 'null' AND NOT is_empty"
    violation_sql = """CASE
        WHEN field_name IS NULL THEN IF(json_type IS NULL, 'not_json', NULL)
        WHEN field_type IS NULL THEN 'undeclared'
        WHEN json_type IN ('null', field_type) OR is_required AND is_empty THEN NULL
        WHEN NOT (json_type = 'integer' AND field_type = 'fraction') THEN 'wrong_type' END"""
    observed_fields = lookup_join(
        type_counts, specs, ["dataset", "field_name"], "left"
    ).selectExpr(
        *group_keys,
        "ifnull(field_name, '') AS field_name",
        f"{violation_sql} AS violation",
        "n_rows",
    )

    object_counts = type_counts.filter(
        "field_name IS NULL AND json_type = 'object'"
    ).select(*group_keys, "n_rows")
    populated_counts = (
        type_counts.filter(is_populated)
        .groupBy(*group_keys, "field_name")
        .agg(F.sum("n_rows").alias("n_filled"))
    )
    missing_fields = (
        lookup_join(object_counts, specs.filter("is_required"), "dataset")
        .join(populated_counts, [*group_keys, "field_name"], "left")
        .selectExpr(
            *group_keys,
            "field_name",
            "'missing' AS violation",
            "n_rows - ifnull(n_filled, 0) AS n_rows",
        )
    )
    return (
        observed_fields.unionByName(missing_fields)
        .filter("violation IS NOT NULL AND n_rows > 0")
        .groupBy("dataset", "field_name", "violation")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("org_id").alias("n_orgs"),
            F.min("ingest_date").alias("first_date"),
            F.max("ingest_date").alias("last_date"),
        )
    )
