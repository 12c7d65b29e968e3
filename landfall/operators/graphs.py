"""Path traversal and connected components on edge tables.

Each loop takes a number of iterations logarithmic in the length of the longest path. Every iteration
is staged, so losing an executor requires recomputing at most one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.joins import lookup_join
from landfall.storage import stage, stage_with_metrics


def follow_links(
    links: DataFrame,
    keys: Sequence[str],
    max_steps: int | None = None,
    large_group_threshold: int = 1000,
) -> DataFrame:
    """Return the rows on each group's path, starting at `node` "" and following `successor`.

    `links` has one row per group (defined by `keys`) and node. Traversal stops before a missing or already
    visited node, or after `max_steps` rows. Adds two columns: `step`, the row's zero-based position on the
    path, and `next_step`, its successor's position, or null if the successor is not on the path.

    Most groups are tiny and are traversed within a single row. Groups with at least `large_group_threshold`
    links are traversed with joins instead, so they need not fit in one task. `links` is read several times.
    """
    large_groups = (
        links.groupBy(*keys).count().filter(F.col("count") >= large_group_threshold)
    )
    if large_groups.isEmpty():
        return _follow_within_rows(links, keys, max_steps)
    small_df, large_df = (
        lookup_join(links, large_groups, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return _follow_within_rows(small_df, keys, max_steps).unionByName(
        _follow_by_doubling(large_df, keys, max_steps)
    )


def _follow_within_rows(
    links: DataFrame, keys: Sequence[str], max_steps: int | None
) -> DataFrame:
    """Collect each group into one row and traverse its path. Only safe for groups known to be small."""
    link_cols = [name for name in links.columns if name not in keys]
    grouped = links.groupBy(*keys).agg(
        F.collect_list(F.struct(*link_cols)).alias("links")
    )
    steps = grouped.withColumn("nodes", F.col("links.node")).select(
        *keys, F.inline(_path_within_row(max_steps))
    )
    return stage(steps.select(*keys, "link.*", "step", "next_step"))


def _path_within_row(max_steps: int | None) -> Column:
    """Build an expression for the path through the `links` array, as structs of `link`, `step` and `next_step`.

    Requires a parallel `nodes` array. The accumulator tracks the visited array positions in `places` and the
    next position in `upcoming`, which is 0 if there is none.
    """
    max_length = (
        "size(links)" if max_steps is None else f"least(size(links), {int(max_steps)})"
    )
    initial_state = "named_struct('places', cast(array() AS array<int>), 'upcoming', int(array_position(nodes, '')))"
    is_revisit = "array_contains(walk.places, walk.upcoming)"
    next_state = """named_struct(
        'places', concat(walk.places, array(walk.upcoming)),
        'upcoming', int(array_position(nodes, element_at(links, walk.upcoming).successor)))"""
    next_step = f"""CASE WHEN step + 1 < size(walk.places) THEN step + 1
        WHEN {is_revisit} THEN int(array_position(walk.places, walk.upcoming)) - 1 END"""
    return F.expr(
        f"""aggregate(
            sequence(1, {max_length}),
            {initial_state},
            (walk, turn) -> IF(walk.upcoming > 0 AND NOT {is_revisit}, {next_state}, walk),
            walk -> transform(walk.places, (place, step) ->
                named_struct('link', element_at(links, place), 'step', step, 'next_step', {next_step})))"""
    )


def _follow_by_doubling(
    links: DataFrame, keys: Sequence[str], max_steps: int | None
) -> DataFrame:
    """Traverse each group's path by pointer doubling.

    Before each iteration, the first `stride` steps are known and `jump` points to the node `stride` links ahead.
    """
    nodes = links.select(
        *keys,
        "node",
        F.col("successor").alias("jump"),
        F.when(F.col("node") == "", 0).alias("step"),
    )
    stride, n_found = 1, 1
    while n_found and (max_steps is None or stride < max_steps):
        jump_lookup = nodes.select(
            *keys, F.col("node").alias("jump"), F.col("jump").alias("further")
        )
        reached_nodes = (
            nodes.filter(F.col("step").isNotNull())
            .groupBy(*keys, F.col("jump").alias("node"))
            .agg((F.min("step") + stride).alias("arrival"))
        )
        nodes, n_found = stage_with_metrics(
            lookup_join(nodes, jump_lookup, [*keys, "jump"], "left")
            .join(reached_nodes, [*keys, "node"], "left")
            .select(
                *keys,
                "node",
                F.col("further").alias("jump"),
                F.coalesce("step", "arrival").alias("step"),
            ),
            F.count_if(F.col("step") >= stride),
        )
        stride *= 2

    on_path = (
        F.col("step").isNotNull() if max_steps is None else F.col("step") < max_steps
    )
    node_steps = nodes.filter(on_path).select(*keys, "node", "step")
    successor_steps = node_steps.withColumnsRenamed(
        {"node": "successor", "step": "next_step"}
    )
    return stage(
        links.join(node_steps, [*keys, "node"]).join(
            successor_steps, [*keys, "successor"], "left"
        )
    )


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following its single `target` until a node has no target.

    Returns `node`, `root` and the number of `hops`. `root` and `hops` are null if the path enters a cycle.
    """
    paths = stage(
        pointers.select(
            "node",
            "target",
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("done"),
        )
    )
    prev_n_pending = None
    while prev_n_pending != 0:
        target_paths = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "done").alias("onward"),
        )
        extended = lookup_join(
            paths.filter(~F.col("done")), target_paths, "target", "left"
        ).select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.done", F.lit(True)).alias("done"),
        )
        paths, n_pending = stage_with_metrics(
            extended.unionByName(paths.filter("done")), F.count_if(~F.col("done"))
        )
        # A terminating path has a node at every shorter distance from its root, so if an iteration resolves
        # nothing, all remaining paths lead to cycles.
        if n_pending == prev_n_pending:
            break
        prev_n_pending = n_pending
    done = F.col("done")
    return paths.select(
        "node",
        F.when(done, F.col("target")).alias("root"),
        F.when(done, F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge table to its `component`, identified by the component's smallest node.

    The smallest node itself gets no row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("lowest")

    def get_min_parents(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("parent").alias("lowest"))

    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    links, n_updated = stage_with_metrics(
        directed_edges.filter(node != parent).distinct(), F.count("*")
    )
    while n_updated:
        grandparents = get_min_parents(links).withColumnRenamed("node", "parent")
        large_star_edges = lookup_join(links, grandparents, "parent", "left").select(
            node,
            F.coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        small_star_edges = lookup_join(
            large_star_edges, get_min_parents(large_star_edges), "node"
        ).select(
            F.when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
            (F.col("moved") | (parent != min_parent)).alias("moved"),
        )
        links, n_updated = stage_with_metrics(
            small_star_edges.groupBy("node", "parent").agg(
                F.max("moved").alias("moved")
            ),
            F.count_if("moved"),
        )
    return links.select(node, parent.alias("component"))
