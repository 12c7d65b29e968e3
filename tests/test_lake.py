import os
from datetime import UTC, date, datetime, timedelta
from math import ceil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.lake.catalog import discover_partitions, create_external_table
from landfall.lake.keyed_table import KeyedTable
from landfall.lake.landing import (
    FILE_ROW_LIMITS,
    land,
    append_with_file_row_limit,
    append_datasets,
    stamp_ingest,
)
from landfall.lake.reading import read_with_schema_drift, read_landed
from landfall.queries.lake import land_bounded_files
from landfall.sources.tables import read_table
from landfall.storage import (
    scratch_path,
    short_lived_stages,
    create_small_df,
    stage,
    unique_name,
)
from tests.helpers import NOON, list_data_files, get_executed_plan, rows

TOMORROW = NOON + timedelta(days=1)


@pytest.mark.parametrize("output_format", ["parquet", "json"])
def test_ingest_timestamp_preserves_microseconds_and_utc_date(
    spark, tmp_path, output_format
):
    ingest_ts = datetime(2024, 1, 2, 1, 0, 0, 123456, UTC)
    assert (
        land(stamp_ingest(spark.range(1), ingest_ts), str(tmp_path), output_format) == 1
    )
    landed_df = read_landed(
        spark,
        str(tmp_path),
        "ingest_date date, ingest_ts_utc timestamp, absent int",
        output_format,
    )
    assert rows(landed_df) == [(date(2024, 1, 2), ingest_ts, None)]


def test_append_datasets_skips_empty_datasets_and_rejects_invalid_format(
    spark, tmp_path
):
    datasets = {
        "some": stamp_ingest(spark.range(2), NOON),
        "none": stamp_ingest(spark.range(0), NOON),
    }
    with pytest.raises(ValueError, match="output_format"):
        append_datasets(datasets, str(tmp_path), "csv")
    assert append_datasets(datasets, str(tmp_path)) == {"some": 2, "none": 0}
    assert [folder.name for folder in tmp_path.iterdir()] == ["some"]


def test_file_row_limit_holds_for_mostly_identical_rows(spark, tmp_path):
    ingest_date = F.when(F.col("id") < 1990, NOON.date()).otherwise(TOMORROW.date())
    duplicates_df = spark.range(2000, numPartitions=16).select(
        F.lit("same").alias("payload"), ingest_date.alias("ingest_date")
    )
    assert append_with_file_row_limit(duplicates_df, str(tmp_path), max_rows=50) == 2000
    for partition, n_rows in (
        ("ingest_date=2025-08-24", 1990),
        ("ingest_date=2025-08-25", 10),
    ):
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / partition)
        ]
        assert (
            sum(row_counts) == n_rows
            and 0 < min(row_counts) <= max(row_counts) <= 50
            and len(row_counts) <= 2 * ceil(n_rows / 50)
        )


def test_file_stats_match_input_row_counts(spark, odd_dir):
    file_stats = rows(land_bounded_files(spark, odd_dir))
    assert [row[:3] for row in file_stats] == [
        (dataset, *count_row)
        for dataset in FILE_ROW_LIMITS
        for count_row in rows(
            read_table(spark, odd_dir, f"landed_{dataset}")
            .groupBy("ingest_date")
            .count()
        )
    ]
    assert all(row[3:] == (0, 1, row[2]) for row in file_stats)


def test_read_merges_conflicting_schemas_within_a_partition(spark, tmp_path):
    path = str(tmp_path / "100% drift")
    assert read_with_schema_drift(spark, path).isEmpty()
    land(
        stamp_ingest(spark.sql("SELECT 1 AS id, string(NULL) AS v, 1L AS n"), NOON),
        path,
    )
    land(
        stamp_ingest(
            spark.sql("SELECT 2 AS id, 3L AS v, 0.5D AS n, true AS added"), NOON
        ),
        path,
    )
    land(stamp_ingest(spark.sql("SELECT 3 AS id, array(1) AS v"), TOMORROW), path)
    assert rows(
        read_with_schema_drift(spark, path),
        "id",
        "v",
        "n",
        "added",
        F.day("ingest_date"),
    ) == [
        (1, None, 1.0, None, 24),
        (2, "3", 0.5, True, 24),
        (3, "[1]", None, None, 25),
    ]


def test_external_table_reads_only_discovered_partitions_and_declared_columns(
    spark, tmp_path
):
    table_name = unique_name("activities")
    df = spark.sql("SELECT 'a' AS lead_id, 'Call' AS _type, 'long' AS note")
    land(stamp_ingest(df, NOON), str(tmp_path))
    land(stamp_ingest(df, TOMORROW), str(tmp_path))
    for _ in range(2):
        create_external_table(
            spark,
            table_name,
            os.path.relpath(tmp_path),
            "lead_id string, activity_at string",
        )
    assert spark.table(table_name).isEmpty()
    assert rows(discover_partitions(spark, table_name)) == rows(
        discover_partitions(spark, table_name)
    )

    today_df = spark.sql(
        f"SELECT lead_id, activity_at FROM {table_name} WHERE ingest_date = '2025-08-24'"
    )
    assert rows(today_df) == [("a", None)]
    assert "PartitionFilters: [isnotnull(ingest_date" in get_executed_plan(
        today_df
    ) and "note" not in get_executed_plan(today_df)


def make_keyed_table(spark, path, **options):
    return KeyedTable(
        spark, str(path), "id long, version int", ["id"], ["version"], **options
    )


def versions(spark, *pairs):
    return create_small_df(spark, pairs, "id long, version int")


@pytest.mark.parametrize(
    ("options", "n_superseded"),
    [
        ({"rewrite_share": 0}, 8),
        ({"rewrite_share": 99}, 0),
        ({"rewrite_share": 99, "max_loads": 2}, 3),
    ],
    ids=["rewriting", "keeping_loads", "folding_loads"],
)
def test_merge_keeps_latest_version_despite_late_and_duplicate_batches(
    spark, tmp_path, options, n_superseded
):
    assert make_keyed_table(spark, tmp_path).read().isEmpty()
    for batch in (
        [(1, 5), (2, 1), (2, 2)],
        [(1, 3), (3, 1)],
        [],
        [(2, 9)],
        [(1, 3), (3, 1)],
    ):
        make_keyed_table(spark, tmp_path, **options).merge(versions(spark, *batch))
    assert rows(make_keyed_table(spark, tmp_path).read()) == [(1, 5), (2, 9), (3, 1)]
    assert len(make_keyed_table(spark, tmp_path).superseded()) == n_superseded


def test_small_merge_does_not_rewrite_large_table(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.merge(spark.range(50_000).withColumn("version", F.lit(1)))
    table.merge(versions(spark, (7, 2)))
    assert table.superseded() == []
    assert rows(table.read().groupBy("version").count()) == [(1, 49_999), (2, 1)]
    table.replace(versions(spark, (0, 0)))
    assert rows(table.read()) == [(0, 0)] and len(table.superseded()) == 2


def test_failed_merge_preserves_previous_state(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.merge(versions(spark, (1, 1)))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(9).withColumn(
                "version", F.expr("IF(id < 8, 2, raise_error('stopped'))")
            )
        )
    assert rows(table.read()) == [(1, 1)]


def test_staging_uses_checkpoint_dir_and_cleans_up_short_lived_stages(spark):
    def get_staging_dir(staged_df):
        return Path(staged_df.inputFiles()[0].removeprefix("file://")).parent

    retained_dir = get_staging_dir(stage(spark.range(1)))
    with short_lived_stages(spark):
        temp_dir = get_staging_dir(stage(spark.range(1)))
    assert str(retained_dir.parent) == spark.conf.get("spark.checkpoint.dir")
    assert retained_dir.exists() and not temp_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "stage")
