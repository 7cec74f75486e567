"""Corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from emberstack.llm import (contamination, fingerprints, mixing, near_duplicates, quality, repeated_passages, sharding,
                            token_files, toxicity, web_archives)
from emberstack.llm.words import WordScanner

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row string"


def corpus(seed: int = 3) -> list[tuple]:
    """Made-up documents: random words, edited copies, shared passages, null, blank, short and repeated texts."""
    r = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "né", "tu") for b in ("r", "s", "tt", "v", "zo", "!")]
    fresh = lambda n: [r.choice(words) + str(r.randint(0, 40)) for _ in range(n)]
    passage, base = fresh(60), fresh(120)
    texts = [None, "", " \n\t ", "one", "one", "two words", " ".join(base), " ".join(base).upper(), "x" * 5000]
    for k in range(12):
        edited = list(base)
        edited[r.randrange(120)] = f"edit{k}"
        texts.append((" \n"[k % 2]).join(edited))
    texts += [" ".join(fresh(r.randint(5, 90)) + passage + fresh(r.randint(5, 90))) for _ in range(10)]
    texts += [" ".join(fresh(r.randint(1, 200))) for _ in range(25)]
    return [(10 * i + 1, t, "en", None if i % 7 == 0 else f"s{i % 4}", None, 0.5, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(lower(text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_possible_pairs_miss_no_similar_pair(spark):
    r = random.Random(5)
    common = list(range(60))
    sets = [common + [1000 * k + j for j in range(r.randint(1, 40))] for k in range(1, 40)]
    sets += [s[:-1] + [7] for s in map(list, sets[:10])]
    table = spark.createDataFrame([(k, k, sorted(set(s))) for k, s in enumerate(sets)], "id long, component_id long, shingles array<long>")
    found = {(p.a, p.b) for p in near_duplicates._possible_pairs(table, 75).collect()}
    similar = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
               if 4 * len(set(sets[a]) & set(sets[b])) >= 3 * len(set(sets[a]) | set(sets[b]))}
    assert similar <= found


def test_contamination_equals_a_plain_scan(spark, docs, rows):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = rows[6][1].split(" ")
    items = [(1, " ".join(long[20:50])), (2, " ".join(long[30:37])), (3, "ONE"), (4, None), (5, "..."), (None, "two words"), (6, "no such words here")]
    windows = {}
    for i, text in items:
        w = split.findall(lower(text or ""))
        for k in range(len(w) - min(13, len(w)) + 1 if w and i else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(i))
    want = {}
    for i, text, *_ in rows:
        w, hit, found = split.findall(lower(text or "")), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want[i] = (len(w), sorted(hit), sorted(found))
    got = contamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: (r.n_words, r.hit_words or [], r["items"]) for r in got} == want
    assert any(w[1] for w in want.values())


def test_repeated_passages_equal_a_plain_scan(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w, gone = WORD.findall(text or ""), set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want and any(n for _, n, _ in want.values())


def test_fingerprints_follow_the_window_rule(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    texts = [r[1] or "" for r in rows]
    for k, (i, *_) in enumerate(rows):
        text, after = texts[k], texts[(k + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if text == after:
            assert got[i].near_next == 1
    assert got[rows[3][0]].fingerprint == got[rows[4][0]].fingerprint
    assert np.mean([got[r[0]].near_edited for r in rows if len((r[1] or "").split()) > 60]) > 0.4
    for r in got.values():
        # Kept marks are never further apart than a window.
        at = [m.positions for m in r.marks]
        assert at == sorted(at) and all(b - a <= fingerprints.WINDOW for a, b in zip(at, at[1:]))


def test_highest_quotients_equal_seats_dealt_one_by_one():
    r = random.Random(2)
    for _ in range(60):
        weights = [r.choice([0, 1, 2, 3, 50, 1000]) for _ in range(r.randint(1, 9))]
        most, seats = [r.randint(0, 60) for _ in weights], r.randint(0, 150)
        held = [0] * len(weights)
        for _ in range(seats):
            open_ = [k for k in range(len(weights)) if held[k] < most[k] and weights[k]]
            if not open_:
                break
            held[max(open_, key=lambda k: (weights[k] / (2 * held[k] + 1), -k))] += 1
        got = mixing.highest_quotients(np.array(weights), seats, np.array(most))
        assert got.sum() == sum(held) and np.abs(got - held).max() <= 1


def test_mix_meets_its_targets(docs, rows):
    got = mixing.mix(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    assert {r.doc_id: r.size for r in got} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK
        assert own[0].target <= 3 * own[0].source_size


def test_lookup_table_is_even_and_moves_little():
    names = [f"n{k}" for k in range(20)]
    table = sharding.lookup_table(names, 5003)
    counts = np.bincount(table, minlength=20)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.lookup_table(names[:-1], 5003)
    assert np.mean([a != b for a, b in zip(table, fewer)]) < 0.25


def test_token_files_give_any_token(docs, rows):
    ids = np.array([0, 255, 256, 50_000, 70_000, 1 << 24] * 300)
    file = token_files.TokenFile(token_files.pack(ids, np.array([1]), np.array([0])))
    assert (file.decode() == ids).all() and [file[k] for k in range(len(ids))] == ids.tolist()


def test_token_checksums_equal_the_tokenizer(docs, rows, scratch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = token_files.token_checksums(token_files.write_tokens(docs, path, scratch)).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in got} == want


def test_encoder_equals_the_tokenizer_on_odd_texts():
    import pyarrow as pa
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Random strings made up for the test: signs, contractions, rare white space, several scripts, an added token.
    parts = [*"ab Z09 \n\t\r ,._-<|é×ß²«\x85\xa0\u2003\u3000\x0b\x1c\x00\x7f\u0301ωЖ中😀’", "'s", "'re", " the", "\n\n", "  ", "<|endoftext|>"]
    r = random.Random(5)
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(20_000)]
    texts += [t.replace("<|endoftext|>", "") for t in texts]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == want
    assert [ids.tolist() for ids in encoder.encode(pa.array([None, "", "a"]))] == [[], [], encoder.tokenizer.encode("a").ids]


def test_words_are_encoded_once_whatever_follows_them():
    import pyarrow as pa
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [f" {a}{b}é" for a in "abcdefghij" for b in "klmnopqrst"]
    list(encoder.encode(pa.array([word + sign for word in words for sign in ("", ",", ".", "!", "?", "...", " ", "\n")])))
    assert len(encoder.known) == len(words) + 7


def test_archives_round_trip_and_single_frames(spark, rows, scratch):
    pages = [(i, f"http://example.org/{i}?ü= \n", t) for i, t, *_ in rows]
    index = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch)
    last = {}
    for i, _, t in pages:
        last[t or ""] = i
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in web_archives.read_archives(index).collect()}
    assert got == {i: ("response" if last[t or ""] == i else "revisit", None if last[t or ""] == i else last[t or ""], len((t or "").encode()))
                   for i, _, t in pages}
    place = index.where(f"page_id = {rows[6][0]}").first()
    frame = web_archives.read_frame(place.name, place.frame)
    record, = web_archives.parse_records(frame[place.offset:place.offset + place.size])
    assert record["payload"].decode() == rows[6][1] and record["url"] == pages[6][1]


def test_classifiers_reach_held_out_accuracy(spark, sf_mid):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    for query, label in ((quality.quality_query, "quality"), (toxicity.toxicity_query, "toxic")):
        held_out = [r for r in query(spark, sf_mid).collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][label] for r in held_out]) >= 0.9


def test_word_hashes_depend_on_the_word_alone():
    import pyarrow as pa
    scanner = WordScanner(lower=True)
    joined, = scanner.scan(pa.array(["Ab cd", None, "", "ab", "cdab cd"]))
    assert np.diff(joined.first).tolist() == [2, 0, 0, 1, 2]
    assert joined.hashes[0] == joined.hashes[2] and joined.hashes[1] == joined.hashes[4] != joined.hashes[3]


def test_pipeline_on_empty_tables(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    for query in (fingerprints.fingerprints_query, quality.quality_query, repeated_passages.repeated_passages_query, token_files.token_files_query):
        assert query(spark, scratch).count() == 0


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, rows, scratch):
    spark.createDataFrame([(r[0], 1, 0) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, rows[-1][1])], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch).count() == len(rows)
    for stage in (corpus_pipeline.drop_contaminated, corpus_pipeline.mix_sources):
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch).collect()} == {r[0] for r in rows[:-1]}
