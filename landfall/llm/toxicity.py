"""Score texts for toxicity with a linear softmax classifier over a bag of subword embeddings.

Each text is represented by the average embedding of its words' character n-grams. The embeddings and the
classifier are trained jointly. Subwords let the model generalize to unseen misspellings of an insult, which share
most of their n-grams with spellings in the training data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.arrays import to_list_array, lengths_to_offsets
from landfall.llm.corpus import (
    WHITESPACE,
    select_text_bytes,
    split_batches,
    text_or_empty,
)
from landfall.llm.execution import map_batches, map_column, settle

_NGRAM_LENGTHS = range(3, 9)
_BUCKET_BITS = 22
_NO_NGRAM = 1 << _BUCKET_BITS
# Excludes punctuation that is often substituted for letters, such as "$", "*" and "!".
_WORD_DELIMITERS = WHITESPACE + '.,;:?"()[]{}|'
_DELIMITERS_TO_SPACES = bytes.maketrans(
    _WORD_DELIMITERS.encode(), b" " * len(_WORD_DELIMITERS)
)
# Neutral n-grams added to every bag for smoothing, so one spurious n-gram cannot dominate a very short text.
_PADDING_NGRAMS = 1000
# Chi-square critical value for p = 0.001.
_MIN_CHI_SQUARE = 10.83
_BLOCK_BYTES = 1 << 16
_BAG_BATCH_SIZE = 128
_BAG_SCHEMA = "draw long, toxic int, buckets array<int>, counts array<int>"
_FREQUENCY_SCHEMA = "draw long, toxic int, subwords array<int>, shares array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with one embedding per n-gram bucket in `vocabulary`. Other n-grams get the zero vector."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score`, the probability that its full text is toxic.

        Null or empty text scores the same as text with no known n-grams. Every row is scored regardless of its id,
        and identical texts get identical scores. Other columns are ignored, and empty input gives an empty result.
        """
        return docs.select("doc_id", self.score_of_text().alias("score"))

    def score_of_text(self) -> Column:
        """Return an expression that computes the toxicity score of the `text` column."""
        return map_column(
            text_or_empty().cast("binary"), self._score_partition, "double"
        )

    def _score_partition(self, texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Averaging and the output layer are both linear, so each embedding's log-odds can be precomputed.
        bucket_log_odds = np.zeros(_NO_NGRAM + 1, np.float32)
        bucket_log_odds[self.vocabulary] = self.embeddings @ (
            self.class_weights[:, 1] - self.class_weights[:, 0]
        )
        for batch in split_batches(
            (pa.record_batch({"text": chunk}) for chunk in texts), _BLOCK_BYTES
        ):
            buckets, offsets = _hash_subwords(batch["text"].to_pylist())
            totals = np.add.reduceat(
                bucket_log_odds.take(buckets).sum(axis=0),
                offsets[:-1],
                dtype=np.float64,
            )
            n_ngrams = np.add.reduceat(
                (buckets != _NO_NGRAM).sum(axis=0, dtype=np.uint8),
                offsets[:-1],
                dtype=np.int64,
            )
            log_odds = (
                totals / (n_ngrams + _PADDING_NGRAMS)
                + self.class_biases[1]
                - self.class_biases[0]
            )
            yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 4000,
    max_vocabulary: int = 4096,
    embedding_dim: int = 8,
    n_steps: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in `labels` (`doc_id`, `toxic`), weighting both classes equally.

    Spark takes a seeded sample of at most `max_examples_per_class` documents per class, counts their n-grams and
    keeps the `max_vocabulary` most discriminative ones. These two limits bound the data collected to the driver.

    Other label values and labels with no matching document are ignored. Texts are deduplicated per label, and null
    text is treated as empty. With no examples every score is 0.5, and with one class all texts score as that class.
    """
    bags = settle(
        map_batches(
            _sample_examples(docs, labels, max_examples_per_class, seed),
            _count_subwords,
            _BAG_SCHEMA,
        )
    )
    vocabulary, evidence = _select_informative_subwords(bags, max_vocabulary)

    def vectorize_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_subword_frequencies(chunk, vocabulary)
                for chunk in pa.table(batch).to_batches(_BAG_BATCH_SIZE)
            )

    examples = (
        settle(map_batches(bags, vectorize_bags, _FREQUENCY_SCHEMA))
        .orderBy("draw", "toxic")
        .toArrow()
    )
    return _fit(
        examples,
        vocabulary,
        evidence,
        embedding_dim,
        n_steps,
        np.random.default_rng(seed),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. Each row is scored on its own text."""
    return docs.filter(model.score_of_text() < threshold)


def _hash_subwords(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram length and character position, and each text's character offset.

    An n-gram may include the space before or after its word. N-grams that span two words map to `_NO_NGRAM`.
    """
    normalized = [
        " " + text.translate(_DELIMITERS_TO_SPACES).decode(errors="replace").lower()
        for text in texts
    ]
    offsets = lengths_to_offsets([len(text) for text in normalized])
    code_points = np.frombuffer(
        "".join([*normalized, " " * _NGRAM_LENGTHS[-1]]).encode("utf-32-le"), np.uint32
    )
    n_chars = offsets[-1]
    buckets = np.empty((len(_NGRAM_LENGTHS), n_chars), np.uint32)
    hashes = np.ones(n_chars, np.uint32)
    spans_words = np.zeros(n_chars, bool)
    for length in range(1, _NGRAM_LENGTHS[-1] + 1):
        hashes ^= code_points[length - 1 :][:n_chars]
        hashes *= np.uint32(0x9E3779B1)
        if length > 2:
            spans_words |= code_points[length - 2 :][:n_chars] == ord(" ")
        if length in _NGRAM_LENGTHS:
            row = buckets[_NGRAM_LENGTHS.index(length)]
            np.maximum(
                hashes >> (32 - _BUCKET_BITS),
                spans_words * np.uint32(_NO_NGRAM),
                out=row,
            )
    return buckets.view(np.int32), offsets


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int, seed: int
) -> DataFrame:
    texts = select_text_bytes(docs)
    valid_labels = labels.filter(F.col("toxic").cast("double").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    matched_labels = settle(
        valid_labels.distinct().join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    clean_sample, toxic_sample = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sampled_docs = texts.join(F.broadcast(clean_sample.union(toxic_sample)), "doc_id")
    deduplicated_docs = sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_docs.select(
        F.xxhash64("text").alias("draw"), "toxic", "text"
    ).distinct()


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BLOCK_BYTES):
        buckets, offsets = _hash_subwords(batch["text"].to_pylist())
        row_buckets = (
            buckets[:, start:stop] for start, stop in zip(offsets[:-1], offsets[1:])
        )
        unique_buckets, counts = zip(
            *(
                np.unique(ids[ids != _NO_NGRAM], return_counts=True)
                for ids in row_buckets
            )
        )
        list_offsets = lengths_to_offsets([len(ids) for ids in unique_buckets])
        yield (
            batch.select(["draw", "toxic"])
            .append_column(
                "buckets", to_list_array(list_offsets, np.concatenate(unique_buckets))
            )
            .append_column(
                "counts",
                to_list_array(list_offsets, np.concatenate(counts).astype(np.int32)),
            )
        )


def _select_informative_subwords(
    bags: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by chi-square, sorted by bucket id, and their evidence (squared log odds ratio)."""
    n_docs, n_toxic = (
        float(n or 0) for n in bags.agg(F.count("*"), F.sum("toxic")).first()
    )
    by_bucket = bags.select("toxic", F.explode("buckets").alias("bucket")).groupBy(
        "bucket"
    )
    doc_freq = F.count("*")
    toxic_freq = F.sum("toxic")
    chi_square = F.try_divide(
        n_docs * (toxic_freq * n_docs - doc_freq * n_toxic) ** 2,
        doc_freq * (n_docs - doc_freq) * n_toxic * (n_docs - n_toxic),
    )
    odds_ratio = (toxic_freq + 1) / (
        F.try_divide((doc_freq - toxic_freq) * n_toxic, F.lit(n_docs - n_toxic)) + 1
    )
    bucket_stats = by_bucket.agg(
        chi_square.alias("chi_square"), (F.log(odds_ratio) ** 2).alias("evidence")
    )
    significant_buckets = bucket_stats.filter(F.col("chi_square") >= _MIN_CHI_SQUARE)
    top_buckets = (
        significant_buckets.orderBy(F.desc("chi_square"), "bucket")
        .limit(limit)
        .toArrow()
        .sort_by("bucket")
    )
    return top_buckets["bucket"].to_numpy(), top_buckets["evidence"].to_numpy()


def _compute_subword_frequencies(
    bags: pa.RecordBatch, vocabulary: np.ndarray
) -> pa.RecordBatch:
    """Convert each bag to vocabulary indices (`subwords`) and their smoothed relative frequencies (`shares`)."""
    buckets = bags["buckets"].flatten().to_numpy()
    counts = bags["counts"].flatten().to_numpy()
    row_ids = np.repeat(
        np.arange(len(bags), dtype=np.int32), bags["buckets"].value_lengths().to_numpy()
    )
    sizes = np.bincount(row_ids, counts, len(bags)) + _PADDING_NGRAMS
    in_vocab = np.isin(buckets, vocabulary)
    offsets = np.searchsorted(row_ids[in_vocab], np.arange(len(bags) + 1))
    return (
        bags.select(["draw", "toxic"])
        .append_column(
            "subwords",
            to_list_array(
                offsets, np.searchsorted(vocabulary, buckets[in_vocab]).astype(np.int32)
            ),
        )
        .append_column(
            "shares",
            to_list_array(
                offsets,
                (counts[in_vocab] / sizes[row_ids[in_vocab]]).astype(np.float32),
            ),
        )
    )


def _fit(
    examples: pa.Table,
    vocabulary: np.ndarray,
    evidence: np.ndarray,
    embedding_dim: int,
    n_steps: int,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Minimize cross-entropy with Adam, scaling each embedding's learning rate by its n-gram's `evidence`."""
    labels = examples["toxic"].to_numpy()
    subwords, frequencies = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("subwords", "shares")
    )
    row_ids = np.repeat(
        np.arange(len(labels)),
        examples["subwords"].combine_chunks().value_lengths().to_numpy(),
    )
    sample_weights = (0.5 / np.bincount(labels, minlength=2)[labels])[:, None]

    def sparse_matmul(
        vectors: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(target, frequencies * column[source], size)
                for column in vectors.T
            ]
        )

    embeddings = np.zeros((len(vocabulary), embedding_dim))
    class_weights = rng.normal(size=(embedding_dim, 2))
    class_biases = np.zeros(2)
    params = [embeddings, class_weights, class_biases]
    learning_rates = [(evidence / evidence.max(initial=1))[:, None] * 8.0, 0.05, 0.05]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        logits = (
            sparse_matmul(embeddings @ class_weights, subwords, row_ids, len(labels))
            + class_biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grads = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        ) * sample_weights
        subword_grads = sparse_matmul(logit_grads, row_ids, subwords, len(vocabulary))
        grads = [
            subword_grads @ class_weights.T,
            embeddings.T @ subword_grads,
            logit_grads.sum(axis=0),
        ]
        for param, grad, learning_rate, m, v in zip(
            params, grads, learning_rates, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-12)
            )
    return ToxicityModel(vocabulary, embeddings, class_weights, class_biases)
