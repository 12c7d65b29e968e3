import pytest
from pyspark.sql import functions as F

from landfall.operators.joins import lookup_children, lookup_parents, lookup_join
from landfall.session import using_settings
from landfall.storage import create_small_df
from tests.helpers import get_executed_plan, rows

# Spark's defaults, with size thresholds lowered so that a few kilobytes count as a large table.
LARGE_TABLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, how
):
    facts_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("IF(id % 3 = 0, 0, id)")
    )
    lookup_df = facts_df.filter("key % 7 != 1").groupBy("key").count()

    def uses_skew_join(joined_df):
        return "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max(F.struct("*")))
        )

    with using_settings(spark, LARGE_TABLE_JOIN_CONF):
        assert not uses_skew_join(facts_df.join(lookup_df, "key", how))
        assert uses_skew_join(lookup_join(facts_df, lookup_df, "key", how))


def test_duplicate_lookup_keys_do_not_duplicate_rows(spark):
    keys_df = create_small_df(
        spark, [("a",), ("a",), ("gone",), (None,)], "lead_id string"
    )
    children_df = create_small_df(
        spark, [(1, "a"), (2, "A"), (3, None), (4, "a")], "id int, lead_id string"
    )
    assert rows(lookup_children(keys_df, children_df)) == [(1, "a"), (4, "a")]
    assert rows(
        lookup_parents(keys_df, create_small_df(spark, [("a",), ("b",)], "id string"))
    ) == [("a",)]
