"""Lead identity resolution: resolve merged leads and find duplicates that should be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import ascii_lower, is_non_empty
from landfall.operators.graphs import connected_components, resolve_pointers
from landfall.operators.joins import lookup_children, lookup_join
from landfall.operators.versions import dedup_by_key


def resolve_merged_leads(events: DataFrame, activities: DataFrame) -> DataFrame:
    """Resolve each merged lead to its surviving lead and count the activities that still reference the old id.

    Only the latest merge event per lead is used. There is no survivor if the merges form a cycle.
    """
    is_merge = (
        (F.col("object_type") == "lead")
        & (F.col("event_action") == "merged")
        & is_non_empty("merged_into")
    )
    merges = events.filter(is_merge).select(
        F.col("object_id").alias("node"),
        F.col("merged_into").alias("target"),
        "occurred_at",
        "event_id",
    )
    merged_leads = resolve_pointers(
        dedup_by_key(merges, ["node"], ["occurred_at", "event_id"])
    ).select(
        F.col("node").alias("lead_id"),
        F.col("root").alias("survivor_id"),
        F.col("hops").cast("int").alias("n_hops"),
    )
    orphan_counts = (
        lookup_children(merged_leads, activities)
        .groupBy("lead_id")
        .agg(F.count_distinct("id").alias("n_activities"))
    )
    return merged_leads.join(orphan_counts, "lead_id", "left").fillna(
        0, ["n_activities"]
    )


def find_duplicate_groups(leads: DataFrame) -> DataFrame:
    """Group each org's leads that share a contact email address, directly or transitively.

    Leads with the same address are linked to their minimum lead id instead of pairwise, so even an address
    shared by most leads adds only one edge per lead.
    """
    join_keys = ["org_id", "address"]
    lead_emails = (
        leads.select("id", "org_id", F.explode("contacts.emails").alias("emails"))
        .select("id", "org_id", F.explode("emails").alias("address"))
        .filter(F.col("address").contains("@"))
        .withColumn("address", ascii_lower(F.trim("address")))
    )
    shared_emails = (
        lead_emails.groupBy(*join_keys)
        .agg(F.min("id").alias("lowest"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    members = connected_components(
        lookup_join(lead_emails, shared_emails, join_keys).select("id", "lowest")
    )
    members = members.withColumnsRenamed({"node": "lead_id", "component": "group_id"})
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )

    lead_groups = leads.select(F.col("id").alias("lead_id")).join(
        members, "lead_id", "left"
    )
    lead_groups = lead_groups.withColumn("group_id", F.coalesce("group_id", "lead_id"))
    return (
        lookup_join(lead_groups, group_sizes, "group_id", "left")
        .select("lead_id", "group_id", "group_size")
        .fillna(1)
    )
