import random

import pytest

from landfall.llm.toxicity import drop_toxic, train_toxicity
from landfall.storage import create_small_df
from tests.helpers import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_df_with_ids,
)

# Synthetic insults, plus misspellings that do not appear in the training data.
INSULTS = ["grobwick", "snarfling", "vexwhistle"]
MISSPELT_INSULTS = ["grobbwick", "SNARFLINK", "vexwhistel"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(rng, insults):
    return " ".join(
        f"{generate_text(rng, 20)} {rng.choice(insults)}"
        for _ in range(rng.randint(2, 6))
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_toxic_text(rng, INSULTS)
            if n % 5 == 0
            else generate_text(rng, 5 + n % 150)
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (400, 0),
        (401, None),
        (402, 7),
        (None, 1),
        (999, 1),
        (0, 1),
    ]
    return documents(spark, texts + EDGE_CASE_TEXTS), create_small_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def scores(spark, model, texts):
    return [score for _, score in rows(model.score(documents(spark, texts)))]


def test_generalizes_to_unseen_texts_and_misspellings(spark, model):
    rng = random.Random(2)
    assert (
        min(
            scores(spark, model, [generate_toxic_text(rng, INSULTS) for _ in range(50)])
        )
        >= 0.7
    )
    clean_scores = scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, *(generate_text(rng, 1 + n) for n in range(200))],
    )
    assert 0 <= min(clean_scores) and max(clean_scores) < 0.3
    assert (
        min(
            scores(
                spark,
                model,
                [
                    f"{generate_text(rng, 5)} {word}, {word}!"
                    for word in MISSPELT_INSULTS
                ],
            )
        )
        >= 0.7
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_text = generate_text(random.Random(3), 200_000)
    clean_score, toxic_suffix_score = scores(
        spark, model, [clean_text, clean_text + " grobwick" * 15_000]
    )
    assert clean_score < 0.3 and toxic_suffix_score >= 0.7


def test_training_on_bounded_sample_is_independent_of_partitioning(training):
    docs, labels = training
    model_a, model_b = (
        train_toxicity(docs.repartition(n), labels, 30, max_vocabulary=20)
        for n in (1, 5)
    )
    assert len(model_a.vocabulary) == 20
    assert (model_a.vocabulary.tolist(), model_a.embeddings.tolist()) == (
        model_b.vocabulary.tolist(),
        model_b.embeddings.tolist(),
    )


def test_drop_toxic_filters_rows_with_duplicate_or_null_ids_independently(spark, model):
    docs = create_df_with_ids(
        spark,
        [
            (1, "bade"),
            (1, "bade"),
            (1, "grobwick " * 9),
            (None, "grobwick " * 9),
            (None, None),
        ],
    )
    assert drop_toxic(docs, model).columns == docs.columns
    assert rows(drop_toxic(docs, model), "doc_id", "text") == [
        (None, None),
        (1, "bade"),
        (1, "bade"),
    ]


def test_handles_empty_and_single_class_training_data(spark):
    untrained_model = train_toxicity(
        documents(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        scores(spark, untrained_model, ["anything"]) == [0.5]
        and scores(spark, untrained_model, []) == []
    )
    clean_only_model = train_toxicity(
        documents(spark, ["fine"]), create_small_df(spark, [(0, 0)], LABELS_SCHEMA)
    )
    assert scores(spark, clean_only_model, ["anything"])[0] < 0.1
