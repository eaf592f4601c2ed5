"""Each stage of the corpus pipeline on small made-up documents with odd rows."""

import numpy as np
import pytest

import corpus_pipeline as stages
from paddock.llm import bpe
from tests.llm.test_learned_operators import SYLLABLES, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(11)
    found = [(i, words(draw, lang, 40), lang, "abc"[i % 3], 1) for i, lang in enumerate(list(SYLLABLES) * 30)]
    return found + [(900, None, "en", "a", 0), (901, "", None, None, 0), (902, "12 + 3", "de", "a", 6),
                    (903, words(draw, "fr", 50), None, None, 1), (None, words(draw, "de", 45), "de", "b", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_identify_drops_texts_without_a_language_and_fills_labels(spark, docs, rows):
    kept = stages.identify(spark, docs, "")
    assert kept.columns == docs.columns
    langs = {r.doc_id: r.lang for r in kept.collect()}
    assert set(langs) == {row[0] for row in rows} - {900, 901, 902}
    assert langs[903] == "fr" and langs[0] == rows[0][2]


def test_copies_leave_one_document(spark, rows):
    text = rows[0][1]
    some = [*rows[:3], rows[1], (500, " " + text.replace(" ", "\n"), "en", "a", 1), (501, None, None, None, None), (502, "", "en", "a", 0)]
    kept = stages.drop_copies(spark, spark.createDataFrame(some, SCHEMA), "")
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 500, 501]  # the longer copy stays


def test_near_copies_leave_one_document(spark, rows):
    draw = np.random.default_rng(12)
    text = words(draw, "en", 200).split()
    changed = [*text[:100], "another", *text[101:]]
    some = [*rows[:3], (500, " ".join(text), "en", "a", 1), (501, " ".join(changed), "en", "b", 1), (502, None, None, None, None)]
    kept = stages.drop_near_copies(spark, spark.createDataFrame(some, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 500, 502]


def test_mix_follows_the_weights(spark, docs):
    taken = stages.mix(spark, docs, "")
    assert taken.columns == docs.columns
    size = {}
    for row in taken.collect():
        size[row.source] = size.get(row.source, 0) + len((row.text or "").split())
    total = 40 * 120 + 2 + 1 + 50 + 45
    # weights 1, 2, 3 for a, b, c and 1 for the null source, which is capped at three times its 50 words
    assert size[None] == 150
    for source, weight in zip("abc", (1, 2, 3)):
        assert abs(size[source] - (total - 150) * weight / 6) < 100


def test_tokens_give_the_texts_back(spark, docs, rows):
    tokens = stages.tokenise(spark, docs, "")
    assert tokens.columns == ["doc_id", "lang", "source", "ids"]
    texts = {r.doc_id: r.text for r in bpe.decode_ids(tokens, bpe.read_vocabulary()).collect()}
    assert texts == {row[0]: row[1] or "" for row in rows}


def test_every_stage_takes_an_empty_table(spark, docs):
    for _, stage in stages.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_run_one_after_the_other(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = stages.run(spark, str(tmp_path))
    assert result.count() > 60 and result.filter("size(ids) = 0").count() == 0
