"""Language identification: gradients, held-out accuracy and odd rows, on made-up languages."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from emberstack.llm import language_id
from emberstack.llm.labelled import fold

#: Syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["stra", "ßen", "üb", "chl"], "cc": ["кот", "да", "ние", "про"]}
SCHEMA = "doc_id long, text string, lang string, letters string, lang_pred string, score string"


def text(r: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))).capitalize() for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "y", "z") for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)


def test_gradient_equals_small_differences():
    rng = np.random.default_rng(0)
    network = language_id.Network.new(["a", "b", "c"], 5, rng)
    network = network._replace(weights=[w.astype(float) for w in network.weights])
    pieces = language_id.Pieces.of(rng.integers(97, 122, 60).astype(np.uint8), np.array([0, 5, 6, 20, 31]), np.array([5, 6, 20, 28, 36]))
    languages = np.array([0, 1, 2, 1, 0])
    _, slopes = language_id.slopes(network, pieces, languages)
    for weight, slope in zip(network.weights, slopes, strict=True):
        for at in np.argsort(-np.abs(slope), axis=None)[:3]:
            before, sides = weight.flat[at], []
            for step in (1e-4, -1e-4):
                weight.flat[at] = before + step
                sides.append(language_id.slopes(network, pieces, languages)[0])
            weight.flat[at] = before
            np.testing.assert_allclose((sides[0] - sides[1]) / 2e-4, slope.flat[at], rtol=1e-3)


def test_held_out_texts_and_odd_rows(spark):
    r = random.Random(1)
    rows = [(text(r, lang, r.randint(2, 60)), lang) for _ in range(100) for lang in SYLLABLES]
    odd = [(None, "aa"), ("", "aa"), ("12 — 7 !", "bb"), (text(r, "cc", 200_000), None), (text(r, "bb", 9), None), ("ka" * 3000, None)]
    docs = table(spark, rows + odd)
    network = language_id.fit(docs, fold(5) != 0)
    got = {g.doc_id: g for g in language_id.identify(docs, network).withColumn("held_out", fold(5) == 0).collect()}
    held_out = [(got[i].lang_pred, lang) for i, (_, lang) in enumerate(rows) if got[i].held_out]
    assert len(held_out) > 30 and np.mean([a == b for a, b in held_out]) > 0.97
    assert len(got) == len(rows) + len(odd) and all(0 <= g.score <= 1 for g in got.values())
    assert [got[len(rows) + k].lang_pred for k in range(6)] == ["und", "und", "und", "cc", "bb", "aa"]


def test_nothing_or_one_language_to_learn(spark):
    docs = table(spark, [("Kalo mi", "aa"), (None, "bb"), ("?", None)])
    one = language_id.identify(docs, language_id.fit(docs, F.lit(True))).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score) for r in one] == [("aa", 1.0), ("und", 0.0), ("und", 0.0)]
    none = language_id.identify(docs, language_id.fit(docs, F.lit(False)))
    assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}
    empty = docs.limit(0)
    assert language_id.identify(empty, language_id.fit(empty, F.lit(True))).count() == 0
