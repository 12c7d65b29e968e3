import hashlib
import random

import corpus_pipeline
from landfall.storage import create_small_df, stage
from tests.helpers import rows
from tests.llm.corpora import generate_text, create_df_with_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    # "grobwick" is a synthetic stand-in for a toxic term.
    texts = {
        n: f"{generate_text(rng, 60)}{' grobwick' * 3 * (n % 4 == 0)}\nShare this page"
        for n in range(120)
    }
    original = generate_text(rng, 200)
    near_duplicate = original.replace("a ", "a\n") + " more"
    texts |= {
        200: original,
        201: near_duplicate,
        202: original,
        203: None,
        204: "",
        205: generate_text(rng, 50_000),
    }
    input_rows = [
        (n, text, None, ("web", "books", None)[n % 3], None)
        for n, text in texts.items()
    ]
    docs = create_df_with_ids(
        spark, [*input_rows, input_rows[1], (None, "no id", None, "web", 5)], SCHEMA
    )
    create_small_df(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == create_df_with_ids(spark, [], SCHEMA).columns
        stage_outputs[name] = docs = stage(apply_stage(spark, docs, str(tmp_path)))
    ids_by_stage = {
        name: {doc_id for doc_id, in rows(result_df, "doc_id")}
        for name, result_df in stage_outputs.items()
    }

    assert ids_by_stage["toxicity"] == {None, *texts} - set(range(0, 120, 4))
    assert ids_by_stage["line_dedup"] == ids_by_stage["toxicity"] - {202}
    assert rows(
        stage_outputs["line_dedup"].filter("text LIKE '%Share%'"), "doc_id", "n_chars"
    ) == [(1, len(texts[1]))]
    assert ids_by_stage["near_dedup"] == ids_by_stage["line_dedup"] - {201}
    assert (
        stage_outputs["mix_sources"].count() > stage_outputs["near_dedup"].count()
        and ids_by_stage["mix_sources"] <= ids_by_stage["near_dedup"]
    )
    mixed_rows = rows(stage_outputs["mix_sources"], "doc_id", "text")
    expected_digests = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in mixed_rows
    ]
    assert (
        rows(stage_outputs["tokenize"], "doc_id", "decoded_sha256") == expected_digests
    )


def test_empty_tables(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
