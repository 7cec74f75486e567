"""Methods of single operators on made-up rows: fingerprints, mixing targets, sharding, file reading, toxicity, pipeline stages."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from emberstack.llm import contamination, files, fingerprints, mixing, near_duplicates, sharding, token_files, toxicity, web_archives
from tests.llm.test_operators import SCHEMA, WORD, corpus


def plain_marks(text: str) -> list[tuple[int, int]]:
    """Winnowing in plain Python: (hash, position) of the smallest hash per window, the rightmost among equals."""
    gram, window = fingerprints.GRAM, fingerprints.WINDOW
    text = text or ""
    runs = [xxhash.xxh64_intdigest(text[i:i + gram].encode('utf-32-be'), 42) & 0xFFFFFFFF for i in range(max(1, len(text) - gram + 1) if text else 0)]
    out = []
    for low in range(max(1, len(runs) - window + 1) if runs else 0):
        _, at = min((h, -low - k) for k, h in enumerate(runs[low:low + window]))
        if not out or out[-1][1] != -at:
            out.append((runs[-at], -at))
    return out


def test_marks_equal_plain_winnowing(spark):
    r, edge = random.Random(4), fingerprints.GRAM + fingerprints.WINDOW
    texts = [t for _, t, *_ in corpus()] + ["".join(chr(0x4E00 + r.randrange(3000)) for _ in range(900)), "aaa " * 60, "\U0001F600é\n" * 70, "line\n", "\n"]
    texts += ["".join(r.choice("ab \n") for _ in range(n)) for n in (fingerprints.GRAM - 1, fingerprints.GRAM, edge - 2, edge - 1, edge, 4 * edge // 3, 2 * edge)]
    texts += ["".join(r.choice("abcdefgh") for _ in range(r.randrange(4 * edge))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert {k: [(m.marks, m.positions) for m in r.marks] for k, r in got.items()} == {k: plain_marks(t) for k, t in enumerate(texts)}
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        edited = plain_marks(text[:len(text) - len(text) // 4] + after[:len(text) // 4])
        assert got[k].edited_fingerprint == ".".join(dict.fromkeys(f"{h:X}" for h, _ in edited))
        own, other = {h for h, _ in plain_marks(text)}, {h for h, _ in edited}
        assert got[k].near_edited == (pytest.approx(len(own & other) / len(own | other)) if own | other else 1)


@pytest.mark.parametrize("joined", ["", " "])
def test_one_added_character_leaves_long_texts_alike(spark, joined):
    r = random.Random(8)
    text = joined.join(chr(0x4E00 + r.randrange(3000)) for _ in range(4000))
    docs = spark.createDataFrame([(1, text), (2, "x" + text), (3, text[:2000] + "x" + text[2000:])], "doc_id long, text string")
    near = {row.doc_id: row.near_next for row in fingerprints.compare_with_edits(docs).collect()}
    assert min(near.values()) > 0.95


def test_targets_share_the_corpus_by_weight(spark):
    # Made-up sources of very different size: the smallest reach three times their own and pass on the rest.
    sizes = {"a": 90_000, "b": 600, "c": 30_000, None: 12}
    rows = [(k * 1000 + i, source, "w " * (n // 12)) for k, (source, n) in enumerate(sizes.items()) for i in range(12)]
    rows += [(9000 + i, "a", None) for i in range(5)]
    targets, free, left = {}, dict(zip(["a", "b", "c", None], [1, 2, 3, 1])), sum(sizes.values())
    while free:
        full = {s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]}
        if not full:
            targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
            break
        for s in full:
            targets[s] = 3 * sizes[s]
        left, free = left - sum(3 * sizes[s] for s in full), {s: w for s, w in free.items() if s not in full}
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(targets) and len(got) == len(rows)
    assert {r.source: r.source_size for r in got} == sizes


def test_rows_are_placed_in_their_slots_shard(spark):
    rows = [(k, f"text {k}", "mine", 5) for k in range(400)] + [(None, t, None, None) for t in (None, "", "a", "b")] + [(7, "again", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    names = ["red", "green", "blue"]
    got = sharding.shard(docs, names, 101).collect()
    table = sharding.lookup_table(names, 101)
    assert sorted(r.text or "" for r in got) == sorted(t or "" for _, t, *_ in rows)
    assert all(r.shard == names[table[r.slot]] for r in got)
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert min(sum(r.shard == n for r in got) for n in names) > 80


def test_files_are_read_back_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "FILE_BYTES", 1)
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 1)
    pages = spark.range(12).selectExpr("id AS page_id", "'u' AS url", "string(id) AS html")
    index = web_archives.write_archives(pages, scratch)
    assert index.select("name").distinct().count() == 12
    tasks = web_archives.read_archives(index).selectExpr("spark_partition_id() AS task").distinct().count()
    assert tasks >= 6


def test_work_folders_of_other_stores(spark, scratch):
    assert [files.known_uri(x) for x in ("s3a://bucket/a", "file:///a", "/a b")] == ["s3://bucket/a", "file:///a", "/a b"]
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="can't be written to unknown://x"):
        token_files.write_tokens(docs, "none.json", "unknown://x")


def test_label_model_corrects_a_wrong_label():
    r = np.random.default_rng(3)
    truth = np.arange(600) % 4 == 0
    votes = r.random((600, 12)) < np.where(truth, 0.8, 0.05)[:, None]
    known = truth.astype(int)
    known[300:] = -1
    known[[0, 1]] = 0, 1
    posterior = toxicity.label_model(votes.astype(float), known, np.ones(600))
    assert np.mean((posterior > 0.5) == truth) > 0.99 and posterior[0] > 0.5 > posterior[1]


def test_toxic_texts_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held_out = [(labels[r.doc_id], r.predicted) for r in toxicity.toxicity_query(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([p for y, p in held_out if y == 1]) >= 0.9
    assert np.mean([p for y, p in held_out if y == 0]) <= 0.01


def test_windows_too_large_to_send_give_the_same_result(spark, monkeypatch):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    benchmark = spark.createDataFrame([(k, r[1]) for k, r in enumerate(corpus()[-3:])], "item_id int, text string")
    sent = contamination.contamination(docs, benchmark).select("doc_id", "n_words", "hit_words", "items").collect()
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 0)
    joined = contamination.contamination(docs, benchmark).select("doc_id", "n_words", "hit_words", "items").collect()
    assert sorted(map(str, sent)) == sorted(map(str, joined)) and any(r.hit_words for r in sent)


def test_sets_that_share_a_common_passage_never_meet(spark):
    # 80 shingles in common and 20 of their own each: similarity 2 / 3.
    sets = spark.range(400).selectExpr("id", "id AS component_id", "concat(sequence(1L, 80L), sequence(1000 + 20 * id, 1019 + 20 * id)) AS shingles")
    pairs = near_duplicates._possible_pairs(sets, 75)
    assert pairs.count() == 0
    plan = pairs._jdf.queryExecution().analyzed().toString()
    assert "shingle" in plan and "size" in plan


def test_pipeline_stages_on_documents(spark, scratch):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    groups = {r.doc_id for r in near_duplicates.near_duplicates(docs).where("kept").collect()}
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(groups) and len(groups) < len(rows)
    placed = corpus_pipeline.place_in_shards(spark, docs, scratch)
    assert placed.count() == len(rows) and placed.columns == [*docs.columns, "slot", "shard"]
    # No benchmark, no toxic label: only near-duplicates and texts without words go.
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], 1, 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch).collect()
    worded = {r[0] for r in rows if WORD.findall(r[1] or "")}
    assert {r.doc_id for r in out} <= groups & worded and all(r.shard for r in out)
