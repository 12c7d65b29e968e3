"""Small synthetic test corpora and reference implementations for computing expected results."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.storage import create_small_df

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = "row node root count size start spans score draw kept bucket stratum firsts removed a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "ONE",
    "a\x00b",
    "no break é😀 日本語",
    None,
    "",
]


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with `CLASHING_COLUMNS` added. IDs start at 0 unless given as mapping keys."""
    return create_df_with_ids(
        spark, list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    )


def create_df_with_ids(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    df = create_small_df(spark, rows, schema).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba de ki lo mu na pe ri so tu ña zé ßü".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly substituted, deleted or inserted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def brute_force_components[Key: Hashable](
    sets: Mapping[Key, set], threshold: str = "0.8"
) -> dict[Key, Key]:
    """Map each key to the smallest key in its connected component, linking non-empty sets by all-pairs Jaccard similarity."""
    component_ids, min_similarity = {key: key for key in sets}, Fraction(threshold)
    for (key_a, set_a), (key_b, set_b) in combinations(sets.items(), 2):
        if (
            set_a
            and component_ids[key_a] != component_ids[key_b]
            and len(set_a & set_b) >= min_similarity * len(set_a | set_b)
        ):
            low_id, high_id = sorted((component_ids[key_a], component_ids[key_b]))
            component_ids = {
                key: low_id if component_id == high_id else component_id
                for key, component_id in component_ids.items()
            }
    return component_ids
