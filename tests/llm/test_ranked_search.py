"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from emberstack.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string, item long", "item_id string, text string, rank int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for name, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 75 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            scores += [(-score, i)] if score else []
        out |= {(name, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])}
    return out


def made_up(seed=2):
    """Made-up texts: few words, so that many documents tie; null, blank, repeated and one long text."""
    r = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ka", "lo", "né", "7", "Éa") for b in ("r", "s", "tt")]
    text = lambda n: r.choice([" ", "-", "_", "\n"]).join(r.choice(words) for _ in range(n))
    texts = [None, "", " . ", *["same text Kar"] * 40, text(300_000), *[text(r.randint(1, 30)) for _ in range(150)]]
    r.shuffle(texts)
    items = [("a", None), ("b", ""), ("c", "same text"), ("d", "kar KAR kar los"), ("e", "unknown"), ("d", "kar KAR kar los"),
             *[(f"i{k}", text(r.randint(1, 25))) for k in range(12)]]
    return [(3 * i, t) for i, t in enumerate(texts)], items


def tables(spark, docs, items):
    return (spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS).repartition(4),
            spark.createDataFrame([(i, t, 5) for i, t in items], ITEMS))


def found(frame):
    return {(r.item_id, r["rank"], r.doc_id, r.score) for r in frame.collect()}


def test_equals_scoring_every_document(spark):
    docs, items = made_up()
    assert found(ranked_search.search(*tables(spark, docs, items))) == plain(docs, items)


def test_same_result_in_small_tiles_and_several_passes(spark, monkeypatch):
    docs, items = made_up(5)
    monkeypatch.setattr(ranked_search, "TILE_ENTRIES", 20)
    monkeypatch.setattr(ranked_search, "PASS_CHARS", 300)
    assert found(ranked_search.search(*tables(spark, docs, items), top=3)) == plain(docs, items, 3)


def test_empty_tables(spark):
    docs, items = made_up()
    for own in (([], items), (docs, []), ([], []), ([(1, None)], items)):
        assert found(ranked_search.search(*tables(spark, *own))) == set()


def test_long_items_are_cut_into_exact_parts():
    tiles = ranked_search.item_tiles([np.array([0, 1, 1, 2, 2]), np.array([], int), np.array([2])], part=2)
    assert sum(len(t.owner) for t in tiles) == 4
    total = np.zeros((3, 3))
    for tile in tiles:
        np.add.at(total, (tile.owner[:, None], tile.vocabulary[None, :]), tile.counts())
    assert total.tolist() == [[1, 2, 2], [0, 0, 0], [0, 0, 1]]
