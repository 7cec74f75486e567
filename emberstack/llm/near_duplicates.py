"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

Two documents are linked when their sets of word shingles overlap by at least
``threshold`` (Jaccard similarity). A sketch of a set has ``COORDINATES`` places.
In each round every shingle is thrown into a hashed place with a hashed value,
which counts only where earlier rounds left the place empty; after as many
rounds as places, each round aims at one place, so every place fills. Two sketches
agree in a place with probability equal to the similarity. ``BANDS`` groups of
places are hash keys: documents sharing one are compared on their full sets. At
similarity 0.75, a pair shares no band with probability 5e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.components import components
from emberstack.llm.tables import read, saved
from emberstack.llm.words import WordScanner, grams, mix

SHINGLE_WORDS = 5
#: Sizes of sets that meet in one class differ by this factor at most.
SIZE_STEP = 1.05
COORDINATES = 128
BANDS = 32
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 2 * COORDINATES, dtype=np.uint64)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE_SHIFT = np.uint64(64 - COORDINATES.bit_length() + 1)


def shingle_sets(hashes: np.ndarray, first: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each document; a shorter text is one shingle."""
    all_grams = grams(hashes, n)
    out = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= n:
            out.append(np.unique(all_grams[low:high - n + 1]))
        else:
            out.append(grams(hashes[low:high], high - low) if high > low else hashes[:0])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` values per set; rows of empty sets stay empty."""
    sizes = np.array([len(s) for s in sets])
    out = np.full(len(sets) * COORDINATES, _EMPTY)
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)) * COORDINATES, sizes)
    for k in range(2 * COORDINATES):
        if not len(items):
            break
        thrown = mix(items ^ _SEEDS[k])
        place = (thrown >> _PLACE_SHIFT).astype(np.int64) if k < COORDINATES else k - COORDINATES
        least = np.full(len(out), _EMPTY)
        np.minimum.at(least, owner + place, thrown)
        out = np.where(out == _EMPTY, least, out)
        open_sets = (out.reshape(-1, COORDINATES) == _EMPTY).any(axis=1)
        going = open_sets[owner // COORDINATES]
        items, owner = items[going], owner[going]
    return out.reshape(-1, COORDINATES)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """``BANDS`` hash keys for each sketch, different for equal values in other bands."""
    parts = rows.reshape(len(rows), BANDS, COORDINATES // BANDS)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for k in range(parts.shape[2]):
        key = mix(key ^ parts[:, :, k])
    return key.view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _sketch_batches(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(lower=True)
        for batch in batches:
            for words in scanner.scan(batch.column("text")):
                sets = shingle_sets(words.hashes, words.first, n)
                content = [(int(s.sum()), int(np.bitwise_xor.reduce(mix(s)))) if len(s) else (0, 0) for s in sets]
                keys = band_keys(sketches(sets))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[words.rows.start:words.rows.stop],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(content, np.uint64).reshape(-1, 2).view(np.int64)[:, 0]),
                    pa.array(np.array(content, np.uint64).reshape(-1, 2).view(np.int64)[:, 1]),
                    _lists(keys.ravel(), np.full(len(sets), BANDS)),
                ], names=["doc_id", "n_shingles", "content_a", "content_b", "bands"])
    return run


def _shingle_batches(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = WordScanner(lower=True)
        for batch in batches:
            for words in scanner.scan(batch.column("text")):
                sets = shingle_sets(words.hashes, words.first, n)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[words.rows.start:words.rows.stop],
                    _lists(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64), np.array([len(s) for s in sets])),
                ], names=["id", "shingles"])
    return run


def _close_in_size(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    return (pairs
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .withColumn("common", F.size(F.array_intersect("set_a", "set_b")))
            .where(f"100 * common >= {percent} * (size(set_a) + size(set_b) - common)")
            .select("a", "b"))


def _possible_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair ``a, b`` of different components that can reach the similarity, and few others.

    Shingles are ordered from rare to common. Two similar sets must share one of
    their first shingles, and at the first that they share, enough must be left in
    both. So a common passage alone brings no pair together.
    """
    items = sets.selectExpr("id", "component_id", "size(shingles) AS n", "explode(shingles) AS shingle")
    common = items.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    ordered = (items.join(common, "shingle", "left").groupBy("id", "component_id", "n")
               .agg(F.array_sort(F.collect_list(F.struct(F.expr("coalesce(documents, 1) AS documents"), "shingle"))).alias("items")))
    first = (ordered.selectExpr("id", "component_id", "n", f"posexplode(slice(items, 1, n - ({percent} * n + 99) div 100 + 1)) AS (pos, item)")
             .where("item.documents > 1").selectExpr("id", "component_id", "n", "pos", "item.shingle AS shingle"))
    # The smaller set of a pair looks for larger ones class by class, and only where enough of it is left for a set of
    # that class. A shingle that all share comes too late in the order to be looked for, so its sets never meet.
    size_class = lambda n: f"int(floor(ln({n}) / ln({SIZE_STEP})))"
    least = f"greatest(n, {SIZE_STEP - 1e-9} * pow({SIZE_STEP}, size - 1))"
    looking = (first.selectExpr("*", f"explode(sequence({size_class('n')}, {size_class(f'n * 100.001 / {percent}')})) AS size")
               .where(f"{100 + percent} * (n - pos) >= {percent} * (n + {least}) - 0.001"))
    found = first.selectExpr("*", f"{size_class('n')} AS size")
    return (looking.alias("x").join(found.alias("y"), ["shingle", "size"])
            .where(f"(x.n < y.n OR x.n = y.n AND x.id < y.id) AND x.component_id <> y.component_id "
                   f"AND {100 + percent} * least(x.n - x.pos, y.n - y.pos) >= {percent} * (x.n + y.n)")
            .selectExpr("least(x.id, y.id) AS a", "greatest(x.id, y.id) AS b").distinct())


def near_duplicates(docs: DataFrame, threshold: float = 0.75, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group the documents that are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of non-space characters, with A-Z in lower case. Columns of the result,
    one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group), ``kept`` (true for that document).

    Null and blank texts have no shingles and are linked with nothing. Rows that
    repeat an id are one document whose links add up. A row without an id is
    linked with nothing and kept, its group is null.

    Equal sets are first folded into one representative, so copies cost a row
    each. In every bucket of a band all members are compared with one of them, which
    joins dense groups completely. Members of buckets that still hold several
    groups are then matched across groups by their rarest shingles.
    """
    percent = round(threshold * 100)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    types = dict(docs.dtypes)
    sketched = saved(docs.mapInArrow(
        _sketch_batches(shingle_words),
        f"doc_id {types['doc_id']}, n_shingles long, content_a long, content_b long, bands array<long>"), "sketches")

    content = ["n_shingles", "content_a", "content_b"]
    usable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = usable.groupBy(*content).agg(F.min("doc_id").alias("leader"))
    copies = saved(usable.select("doc_id", *content).join(leaders, content)
                   .select("doc_id", "leader").where("doc_id <> leader"), "copies")

    bands = (usable.join(copies, "doc_id", "left_anti")
             .select(F.explode("bands").alias("band"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")))
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(bands.join(shared, "band"), "buckets")
    # In a crowd of edited copies, the text they come from meets most of them: it is compared with all others.
    crowd = shared.groupBy("id").agg(F.sum("members").alias("crowd"))
    hubs = (shared.join(crowd, "id").groupBy("band").agg(F.min(F.struct(F.expr("-crowd AS crowd"), "id", "n")).alias("hub")))
    members = saved(shared.join(hubs, "band").selectExpr("band", "id", "n", "hub.id AS hub", "hub.n AS hub_n"), "buckets")

    tried = saved(members.where(f"id <> hub AND {_close_in_size('n', 'hub_n', percent)}")
                  .selectExpr("least(hub, id) AS a", "greatest(hub, id) AS b").distinct(), "pairs")
    wanted = members.select("id").distinct()
    sets = saved(docs.join(wanted, docs.doc_id == wanted.id, "left_semi")
                 .mapInArrow(_shingle_batches(shingle_words), f"id {types['doc_id']}, shingles array<long>"), "shingles")
    links = saved(_confirmed(tried, sets, percent), "links")

    grouped = components(links)
    rest = (members.where("id <> hub").join(grouped, "id", "left")
            .withColumn("component_id", F.coalesce("component_id", "id")))
    split = rest.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    rest = rest.join(split, "band", "left_semi").select("id", "component_id").distinct()
    across = _possible_pairs(sets.join(rest, "id"), percent).join(tried, ["a", "b"], "left_anti")
    links = links.union(_confirmed(saved(across, "pairs"), sets, percent))

    grouped = components(links.union(copies.selectExpr("leader AS a", "doc_id AS b")))
    return (sketched.select("doc_id", "n_shingles").join(grouped, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, at five words and similarity 0.75."""
    return near_duplicates(read(spark, folder, "documents"))
