"""Resample the sources of a corpus to target weights, with a cap on the epochs per source.

Uses only native DataFrame functions. Supports any number of sources, each of which may be very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import WORD, text_or_empty
from landfall.llm.execution import settle
from landfall.operators.joins import lookup_join
from landfall.operators.ordering import with_row_number, with_running_aggregate


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    numbered = with_row_number(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "place"
    )
    weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        F.lit([float(weight) for weight in cycle])[weight_index].alias("weight"),
    )


class SourceMix:
    """Sampling plan that sets each document's copy count so word counts per source are proportional to `weights`.

    A total of `budget` times the corpus word count is allocated to sources by weight. Each source is capped at
    `max_epochs` epochs, and the excess is redistributed to the others by weight until none exceeds its cap.
    Each document is included once per full epoch. For the final partial epoch, a source's documents are sampled in
    a seeded order until the target is reached, so the error is at most half a document.

    Null is treated as a regular source. A source without a weight is not sampled, and if all sources are capped the
    remaining budget is unused. Null text has no words. Every row counts regardless of its id; rows with the same
    source, id and text are sampled together. Other columns have no effect, and empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.5,
        max_epochs: int = 2,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._draw = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
        word_count = (
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size")
        )
        self._sizes = settle(
            docs.select("doc_id", _source_join_key(), self._draw, word_count)
        )
        self._plan = settle(
            _with_sampling_cutoff(
                _compute_word_targets(self._sizes, weights, budget, max_epochs),
                self._sizes,
            )
        )

    def allocation(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, words `taken`, `copies`, and `source` with `source_size` and `target`."""
        return lookup_join(self._sizes, self._plan, "stratum").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * _copy_count()).alias("taken"),
            _copy_count().alias("copies"),
            "stratum.source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all input columns, repeating each row according to its copy count."""
        keyed_docs = self._docs.select(
            F.struct("*").alias("row"), _source_join_key(), self._draw
        )
        repeats = F.explode(F.array_repeat(F.lit(0), _copy_count()))
        return (
            lookup_join(keyed_docs, self._plan, "stratum")
            .select("row", repeats)
            .select("row.*")
        )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _copy_count() -> Column:
    return F.col("passes") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def _compute_word_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute source targets by water-filling: raise the words per unit weight until no more sources are capped."""
    totals = sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(
        weights.groupBy(_source_join_key()).agg(F.max("weight").alias("weight")),
        "stratum",
        "left",
    )
    sources = settle(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )

    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = F.least(cap, weight * scale)
    full_epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0)).cast("int")
    return sources.select(
        "stratum", size, target.alias("target"), full_epochs.alias("passes")
    )


def _with_sampling_cutoff(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `last_draw`, the partial epoch's cutoff: the hash of the last document whose midpoint is below the target."""
    by_hash = (
        sizes.groupBy("stratum", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("so_far", F.col("size"))
    )
    running = lookup_join(
        with_running_aggregate(by_hash, ["stratum"], ["draw"], "so_far", "sum"),
        targets,
        "stratum",
    )
    remaining_words = F.col("target") - F.col("passes") * F.col("source_size")
    sampled = running.filter(F.col("so_far") - F.col("size") / 2 < remaining_words)
    return targets.join(
        sampled.groupBy("stratum").agg(F.max("draw").alias("last_draw")),
        "stratum",
        "left",
    )
