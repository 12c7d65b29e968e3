"""Group sets from MinHash buckets into connected components by exact Jaccard similarity.

Small buckets emit all their pairs as candidates. Oversized buckets are never expanded into all pairs.
Two of their members can only be similar if they share a rare shingle, or if both have enough frequent ones. This is
checked with the positional filter of Xiao et al., "Efficient similarity joins for near duplicate detection" (2008),
which has no false negatives.

Only the components are needed, so a first pass verifies a few likely matches per set. The second pass verifies all
candidates that are still in different components, which avoids quadratic comparisons in large near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.json import with_struct_fields, with_column_evaluated_once
from landfall.llm.execution import settle
from landfall.llm.union_find import (
    filter_unconnected_pairs,
    find,
    create_empty_forest,
    union_sets,
)
from landfall.operators.joins import lookup_join

_MAX_LEADERS_PER_NODE = 2


@dataclass(frozen=True)
class Jaccard:
    """Test for Jaccard similarity of at least `threshold`. `shingles` maps content to an array, duplicates allowed.

    `measure` optionally overrides how the intersection size (`common`) and `union` size of `content_a` and
    `content_b` are added to each pair.

    `bitmaps` optionally maps a contents table to each `node`'s `max_size`, an upper bound on its set size, and
    `bitmap`, a struct of longs in which every shingle sets one bit. These prune pairs before exact verification.
    """

    shingles: Callable[[Column], Column]
    threshold: float
    measure: Callable[[DataFrame], DataFrame] | None = None
    bitmaps: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")

    def is_met(self, common: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether an intersection of size `common` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        common = common.cast("long")
        return (
            common * ratio.denominator >= (size_a - common + size_b) * ratio.numerator
        )

    def within_reach(self, pairs: DataFrame, bitmaps: DataFrame | None) -> DataFrame:
        """Filter out node pairs (`a`, `b`) whose bitmaps prove that they cannot meet the threshold.

        Each differing bit implies a shingle that is in only one of the sets (Sandes, Teodoro and Melo, 2020).
        """
        if bitmaps is None:
            return pairs
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs, bitmaps.toDF(side, f"max_{side}", f"bitmap_{side}"), side
            )
        fields = bitmaps.schema["bitmap"].dataType.names
        hamming_distance = F.expr(
            " + ".join(
                f"bit_count(bitmap_a.{field} ^ bitmap_b.{field})" for field in fields
            )
        )
        unshared = F.col("unshared")
        max_overlap = F.least(
            "max_a", "max_b", F.expr("(max_a + max_b - unshared) div 2")
        )
        pairs = with_column_evaluated_once(pairs, "unshared", hamming_distance)
        return pairs.filter(
            self.is_met(max_overlap, max_overlap + unshared, max_overlap)
        ).select("a", "b")

    def links(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) whose exact similarity meets the threshold."""
        for side in ("a", "b"):
            pairs = lookup_join(pairs, contents.toDF(side, f"content_{side}"), side)
        measured = (self.measure or self._measure_arrays)(pairs)
        return measured.filter(
            self.is_met(F.col("common"), F.col("union"), F.col("common"))
        ).select("a", "b")

    def _measure_arrays(self, pairs: DataFrame) -> DataFrame:
        """Add the `common` and `union` sizes to each pair.

        To avoid building the union, `union` is an upper bound that includes duplicates whenever the pair meets the
        threshold even with that bound.
        """
        # Separate the set operations from any shingling lambdas so that they can use codegen.
        sets = F.struct(
            *(
                self.shingles(F.col(f"content_{side}")).alias(f"set_{side}")
                for side in ("a", "b")
            )
        )
        pairs = with_column_evaluated_once(
            with_struct_fields(pairs, sets),
            "common",
            F.size(F.array_intersect("set_a", "set_b")),
        )
        common = F.col("common")
        max_union = F.size("set_a") - common + F.size("set_b")
        union = F.when(self.is_met(common, max_union, common), max_union).otherwise(
            F.size(F.array_union("set_a", "set_b"))
        )
        return with_column_evaluated_once(pairs, "union", union)


def generate_bucket_pairs(postings: DataFrame) -> DataFrame:
    """Return node pairs with `a` < `b`, once per shared `bucket`. Use only on buckets known to be small."""
    buckets = postings.groupBy("bucket").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    exploded = buckets.select("nodes", F.posexplode("nodes").alias("place", "b"))
    return exploded.select(
        F.explode(F.slice("nodes", 1, F.col("place"))).alias("a"), "b"
    )


def get_candidate_nodes(candidates: DataFrame, oversized: DataFrame) -> DataFrame:
    return (
        candidates.select(F.explode(F.array("a", "b")).alias("node"))
        .union(oversized.select("node"))
        .distinct()
    )


def group_similar(
    candidates: DataFrame,
    oversized: DataFrame,
    contents: DataFrame,
    similarity: Jaccard,
) -> DataFrame:
    """Build the union-find forest of all similar pairs in `candidates` (`a` < `b`) and within oversized buckets.

    `oversized` has each `node` of an oversized `bucket` and the bucket's `length`, and `contents` has the `content`
    of each involved `node`. All three tables are read several times. If `candidates` has an `n_buckets` column, the
    first pass tries the pairs that share the most buckets.
    """
    contents = contents.select("node", "content")
    bitmaps = settle(similarity.bitmaps(contents)) if similarity.bitmaps else None
    prefixes = settle(_build_prefix_index(oversized, contents, similarity))
    # Route candidates from the same bucket cluster through the filters too, which prune most dissimilar pairs.
    clusters = prefixes.filter("is_crowd").groupBy("node").agg(F.min("holders"))
    for side in ("a", "b"):
        candidates = lookup_join(
            candidates, clusters.toDF(side, f"crowd_{side}"), side, "left"
        )
    candidates = settle(
        candidates.filter("(crowd_a = crowd_b) IS NOT TRUE").drop("crowd_a", "crowd_b")
    )
    prefixes = prefixes.filter(
        similarity.is_met(F.col("rest"), F.col("size"), F.col("rest"))
    ).drop("is_crowd")

    likely_pairs = settle(
        _generate_leader_pairs(prefixes, similarity)
        .unionByName(_select_top_candidates(candidates))
        .distinct()
    )
    initial_edges = similarity.links(
        similarity.within_reach(likely_pairs, bitmaps), contents
    )
    forest = union_sets(create_empty_forest(candidates.sparkSession), initial_edges)

    unconnected_pairs = (
        filter_unconnected_pairs(candidates, forest)
        .select("a", "b")
        .union(_generate_cross_group_pairs(prefixes, forest, similarity))
    )
    unverified_pairs = settle(
        unconnected_pairs.distinct().join(likely_pairs, ["a", "b"], "left_anti")
    )
    return union_sets(
        forest,
        similarity.links(similarity.within_reach(unverified_pairs, bitmaps), contents),
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select each node's best candidate overall and its best with a lower id, which chains mutually similar sets."""
    if "n_buckets" not in candidates.columns:
        return candidates.groupBy("b").agg(F.min("a").alias("a"))
    endpoints = candidates.select("*", F.explode(F.array("a", "b")).alias("node"))
    top_candidates = endpoints.groupBy("node").agg(
        F.expr("max_by(a, n_buckets) FILTER (WHERE a < node) AS lower"),
        F.expr("max_by(if(a < node, a, b), n_buckets) AS likeliest"),
    )
    partner = F.explode(F.array("likeliest", F.coalesce("lower", "likeliest"))).alias(
        "partner"
    )
    return _to_ordered_pairs(top_candidates.select("node", partner), "node", "partner")


def _build_prefix_index(
    oversized: DataFrame, contents: DataFrame, similarity: Jaccard
) -> DataFrame:
    """Index the shingles of each `node` in an oversized bucket, in order of increasing frequency.

    `size` is the node's set size, and `rest` is the number of shingles remaining at each position.

    Rare shingles that occur in exactly the same nodes are equivalent here and collapse into one row, keyed by the
    digest of those nodes (`holders`). All frequent shingles collapse into one row per bucket cluster (`is_crowd`),
    which is the set of buckets with the same leader.

    Shingles unique to a node produce no row. A node with too many of them to match any other is listed only in its
    clusters, with `rest` set to 0, so texts that merely share a passage are not indexed by shingle.
    """
    members = (
        oversized.groupBy("node")
        .agg(F.max("length").alias("longest"))
        .hint("shuffle_hash")
        .join(contents, "node")
    )
    shingled = with_column_evaluated_once(
        members, "listed", similarity.shingles(F.col("content"))
    )
    sets = settle(
        shingled.select("node", "longest", F.array_distinct("listed").alias("shingles"))
    )
    shingle = F.explode("shingles").alias("shingle")
    shingle_stats = (
        sets.repartition("node").select("node", "longest", shingle).groupBy("shingle")
    )
    shingle_stats = shingle_stats.agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("holders"),
        F.max("longest").alias("longest"),
    )
    rare_groups = shingle_stats.filter(2 * F.col("n") < F.col("longest")).groupBy(
        "n", "holders"
    )
    representatives = settle(
        rare_groups.agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )

    # The digest of a single node identifies that node, so unique shingles need no lookup.
    unique_counts = representatives.filter(F.col("n") == 1).select(
        "holders", F.col("weight").alias("n_own")
    )
    size = F.col("size")
    sharable = F.col("size") - F.zeroifnull("n_own")
    set_sizes = sets.select(
        "node", F.size("shingles").alias("size"), F.xxhash64("node").alias("holders")
    )
    node_stats = settle(
        set_sizes.join(unique_counts, "holders", "left").select(
            "node", "size", sharable.alias("sharable")
        )
    )
    is_eligible = similarity.is_met(F.col("sharable"), size, F.col("sharable"))
    eligible_nodes = (
        node_stats.filter(is_eligible)
        .hint("shuffle_hash")
        .join(sets.repartition("node"), "node")
    )
    postings = eligible_nodes.select("node", "size", "sharable", shingle)
    rare_postings = settle(
        lookup_join(
            postings,
            representatives.filter(F.col("n") > 1).hint("shuffle_hash"),
            "shingle",
        ).drop("shingle")
    )

    rare_counts = rare_postings.groupBy("node").agg(F.sum("weight").alias("n_rare"))
    n_frequent = F.when(
        is_eligible, F.col("sharable") - F.zeroifnull("n_rare")
    ).otherwise(0)
    frequent_counts = settle(
        node_stats.join(rare_counts, "node", "left").select(
            "node", "size", n_frequent.alias("rest")
        )
    )
    prefix_window = (
        Window.partitionBy("node")
        .orderBy("n", "holders")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_shingle = rare_postings.withColumn(
        "rest",
        F.col("sharable") - F.coalesce(F.sum("weight").over(prefix_window), F.lit(0)),
    )

    leader_hash = F.xxhash64(F.lit("crowd"), _most_central_node()["node"]).alias(
        "holders"
    )
    leaders = oversized.join(frequent_counts, "node").groupBy("bucket").agg(leader_hash)
    clusters = (
        lookup_join(oversized, leaders, "bucket").select("holders", "node").distinct()
    )
    by_cluster = clusters.join(frequent_counts, "node")
    return by_cluster.withColumn("is_crowd", F.lit(True)).union(
        by_shingle.select(*by_cluster.columns, F.lit(False))
    )


def _most_central_node() -> Column:
    """Select a group's leader: the node with the smallest fraction of shingles rarer than those the group shares."""
    return F.max_by(
        F.struct("node", "size", "rest"),
        F.struct(F.col("rest") / F.col("size"), "rest", "node"),
    )


def _generate_leader_pairs(prefixes: DataFrame, similarity: Jaccard) -> DataFrame:
    """Pair each node with the leaders of the largest posting lists that contain it."""
    leaders = prefixes.groupBy("holders").agg(
        _most_central_node().alias("other"), F.count("*").alias("n")
    )
    leader_pairs = lookup_join(prefixes, leaders, "holders").filter(
        F.col("node") != F.col("other.node")
    )
    grouped_pairs = leader_pairs.filter(_can_reach_threshold(similarity)).groupBy(
        "node", F.col("other.node").alias("leader")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n"), "leader")
    )
    ranked = grouped_pairs.agg(F.max("n").alias("n")).withColumn("place", rank)
    return _to_ordered_pairs(
        ranked.filter(F.col("place") <= _MAX_LEADERS_PER_NODE), "node", "leader"
    )


def _generate_cross_group_pairs(
    prefixes: DataFrame, forest: DataFrame, similarity: Jaccard
) -> DataFrame:
    """Return all cross-group pairs that pass the filters, without self-joining a shingle's largest group."""
    with_roots = settle(find(prefixes, forest, "node", "root"))
    groups = with_roots.groupBy("holders", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("least_size")
    )
    largest_groups = groups.groupBy("holders").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"),
        F.min("least_size").alias("least_size"),
    )
    smaller_group_nodes = lookup_join(with_roots, largest_groups, "holders").filter(
        (F.col("root") != F.col("largest"))
        & similarity.is_met(F.col("rest"), F.col("size"), F.col("least_size"))
    )
    other_nodes = with_roots.select(
        "holders", F.struct("node", "size", "rest", "root").alias("other")
    )
    is_canonical_order = (F.col("other.root") == F.col("largest")) | (
        F.col("other.root") < F.col("root")
    )
    pairs = lookup_join(other_nodes, smaller_group_nodes, "holders").filter(
        is_canonical_order & _can_reach_threshold(similarity)
    )
    return _to_ordered_pairs(pairs, "node", "other.node")


def _can_reach_threshold(similarity: Jaccard) -> Column:
    """Check whether a node and `other` would meet the threshold if all their remaining shingles matched."""
    return similarity.is_met(
        F.least("rest", "other.rest"), F.col("size"), F.col("other.size")
    )


def _to_ordered_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return df.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    )
