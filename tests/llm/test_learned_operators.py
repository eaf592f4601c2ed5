"""Fitted operators: held-out accuracy and recall on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.language import identify_languages
from paddock.llm.neighbours import nearest_neighbours
from paddock.llm.toxicity import score_toxicity

SYLLABLES = {"en": "the ing wh ough ly er", "de": "sch ung ei ü der ß", "fr": "eau é que oi ou ç", "es": "ción ñ ll os í que"}


def words(draw, language, count):
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choice(parts, draw.integers(1, 4))) for _ in range(count))


def test_languages_of_held_out_texts(spark):
    draw = np.random.default_rng(1)
    rows = [(i, words(draw, lang, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, None, "en"), (901, "12 ... 3", None), (902, words(draw, "fr", 9000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("x"))
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[:240] if i % 3 == 1]) > 0.97
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "fr"
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = identify_languages(docs, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in unlabelled] == ["und"]


def test_toxicity_of_held_out_texts(spark):
    draw = np.random.default_rng(2)
    rows, labels = [(5000, None), (5001, "")], []
    for i in range(900):
        text = words(draw, "en", 60).split()
        if i % 4 == 0:  # made-up insult with varying endings
            text[draw.integers(0, 60)] = "grumb" + draw.choice(["le", "ling", "led", "ler"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, labels.filter("doc_id % 3 != 1")).collect()}
    held = [i for i in range(900) if i % 3 == 1]
    assert np.mean([(found[i] >= 0.3) == (i % 4 == 0) for i in held]) > 0.97
    assert found[5000] == found[5001] < 0.3
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


@pytest.mark.parametrize("shard_rows", [400, 5000])
def test_neighbours_recall(spark, shard_rows):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 24)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[200:260] = vectors[200]  # ties
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, []), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit(1))
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 20 = 0"), shard_rows=shard_rows).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        ranks, ids, values = zip(*sorted(found.pop(query)))
        assert ranks == tuple(range(1, 21)) and np.allclose(values, scores[list(ids)])
        hits += len(set(best) & set(ids))
    assert hits / (75 * 20) >= 0.95 and not found
    assert nearest_neighbours(table.limit(0), table).count() == 0
