"""Exact deduplication: count fingerprints with quotient filters, then compare only the texts that share one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import run_bounds, run_start_mask
from landfall.llm.corpus import dedup_by_doc_id, collapse_whitespace, text_or_empty
from landfall.llm.execution import (
    count_shards,
    map_batches,
    map_groups,
    settle,
    materialize_and_count,
)
from landfall.llm.quotient_filter import FILTER_COLUMNS, QuotientFilter
from landfall.operators.joins import lookup_join

_BATCHES_PER_FILTER = 256


def dedup_exact(
    docs_df: DataFrame, fingerprint_bits: int = 64, shard_documents: int = 1 << 20
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per document with `doc_id`, `keep_id` (the group's smallest ID), `group_size`, a `kept` flag
    and the `text_sha256` of the normalized text. Texts are compared byte for byte, so lowering `fingerprint_bits`
    only increases the number of comparisons. Each task merges the filters of about `shard_documents` documents.
    A text adds one filter entry per partition, regardless of how many duplicates it has.

    Null text is treated as empty, and texts are never truncated. Rows that share an ID count as one document with
    the lexicographically greatest text. Each row with a null ID is kept in its own group. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has 1 to 64 bits")
    texts_df = dedup_by_doc_id(docs_df).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    digests_df, n_docs = materialize_and_count(
        texts_df.select(
            "doc_id",
            F.sha2(collapse_whitespace(F.col("text")), 256).alias("text_sha256"),
        )
    )
    fingerprints_df = digests_df.select(
        "doc_id",
        F.shiftleft(F.xxhash64("text_sha256"), 64 - fingerprint_bits).alias(
            "fingerprint"
        ),
    )
    duplicates_df = _find_duplicate_fingerprints(
        fingerprints_df.select("fingerprint"),
        count_shards(docs_df, n_docs, shard_documents),
    )
    candidate_ids_df = settle(
        lookup_join(fingerprints_df, duplicates_df, "fingerprint", "left_semi").select(
            "doc_id"
        )
    )
    groups_df = _verify_duplicates(
        texts_df.join(candidate_ids_df, "doc_id", "left_semi")
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return digests_df.join(groups_df, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _find_duplicate_fingerprints(
    fingerprints_df: DataFrame, n_shards: int
) -> DataFrame:
    """Return the fingerprints that occur more than once, using a quotient filter per partition and shard."""

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_PER_FILTER):
            values = np.concatenate(
                [batch["fingerprint"].to_numpy() for batch in batch_group]
            ).view(np.uint64)
            values = values[np.argsort(values % n_shards)]
            shards = values % n_shards
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": int(shards[start]),
                        **asdict(QuotientFilter.of(values[start:stop])),
                    }
                    for start, stop in zip(*run_bounds(run_start_mask(shards)))
                ]
            )

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        partial_filters = (
            QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist()
        )
        values, counts = QuotientFilter.merge(partial_filters).entries()
        return pa.table({"fingerprint": values[counts > 1].view(np.int64)})

    filters_df = map_batches(
        fingerprints_df, build_filters, f"shard long, {FILTER_COLUMNS}"
    )
    return map_groups(filters_df, ["shard"], find_shard_duplicates, "fingerprint long")


def _verify_duplicates(candidates_df: DataFrame) -> DataFrame:
    normalized_df = settle(
        candidates_df.withColumn("text", collapse_whitespace(F.col("text")))
    )
    groups_df = normalized_df.groupBy("text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return settle(lookup_join(normalized_df, groups_df, "text").drop("text"))
