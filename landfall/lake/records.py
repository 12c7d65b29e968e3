"""Append fetched JSON records to a dataset, preserving all of their fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import (
    append_fields,
    split_namespace,
    suffix_fields,
    with_struct_fields,
)
from landfall.lake.landing import (
    FILE_ROW_LIMITS,
    FORMAT_OPTIONS,
    PARTITION_COLUMN,
    append,
    check_format,
)
from landfall.operators.records import backfill_parent_key
from landfall.operators.schemas import FIELD_SUFFIX, infer_records
from landfall.sources.endpoints import Endpoint
from landfall.storage import child_path

# Ingestion metadata columns. Record fields that collide with these names get a suffix, e.g. `org_id__field`.
LANDING_COLUMNS = ("org_id", "request_key", "run_id", "ingest_ts_utc", PARTITION_COLUMN)
# The Parquet column that maps each user-defined field to its JSON value.
CUSTOM_FIELDS = "custom_fields"


def append_records(
    records_df: DataFrame,
    endpoint: Endpoint,
    add_metadata: Callable[[DataFrame], DataFrame],
    base_path: str,
    output_format: str = "parquet",
    max_rows_per_file: int | None = None,
) -> int:
    """Append rows of `org_id`, `request_key` and `record` to the endpoint's dataset and return the number written.

    `add_metadata` adds the remaining landing columns. JSON Lines output preserves the raw record text. Parquet
    output uses a single schema inferred from all records. User-defined fields share one column so that the schema
    does not grow with the number of orgs.
    """
    check_format(output_format)
    records_df = records_df.select("org_id", "request_key", "record")
    path = child_path(base_path, endpoint.dataset)
    limit = max_rows_per_file or FILE_ROW_LIMITS.get(endpoint.dataset)
    if output_format == "parquet":
        return append(
            add_metadata(_parse_typed_records(records_df, endpoint)),
            path,
            "parquet",
            limit,
        )

    enriched_df = add_metadata(records_df)
    extra_cols = [
        F.col(name)
        for name in enriched_df.columns
        if name not in ("record", PARTITION_COLUMN)
    ]
    if (key := endpoint.key_parameter) in endpoint.declared_fields:
        extra_cols.append(
            F.when(
                ~F.array_contains(F.json_object_keys("record"), key),
                F.col("request_key"),
            ).alias(key)
        )
    return append(
        enriched_df.select(
            to_json_line(F.col("record"), *extra_cols), PARTITION_COLUMN
        ),
        path,
        "text",
        limit,
    )


def to_json_line(record: Column, *extra_cols: Column) -> Column:
    """Format a record as a single JSON line, appending the non-null `extra_cols` as fields."""
    single_line = F.replace(
        F.replace(record, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    extra_json = F.to_json(
        F.struct(*extra_cols), FORMAT_OPTIONS["json"] | {"ignoreNullFields": "true"}
    )
    return append_fields(
        suffix_fields(single_line, LANDING_COLUMNS, FIELD_SUFFIX), extra_json
    ).alias("line")


def _parse_typed_records(records_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    # Use a temporary column name that is unlikely to collide with a record field and force it to be renamed.
    json_column = "__record__"
    split_df = with_struct_fields(
        records_df, split_namespace("record", endpoint.user_defined)
    ).select(
        "org_id",
        "request_key",
        F.col("rest").alias(json_column),
        F.col("taken").alias(CUSTOM_FIELDS),
    )
    typed_df = infer_records(
        split_df, json_column, endpoint.declared_fields, reserved=LANDING_COLUMNS
    )
    if endpoint.key_parameter in endpoint.declared_fields:
        typed_df = backfill_parent_key(typed_df, endpoint.key_parameter, json_column)
    return typed_df.drop(json_column)
