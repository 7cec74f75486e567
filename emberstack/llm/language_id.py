"""Language of texts by a small bidirectional recurrent network over bytes.

The network reads each word forwards and backwards and gives every byte position
a probability for each language. Positions are pooled to words and words to
documents. A word gets the same labels wherever it stands, so a task labels
each distinct word once, however often it occurs.

The network has gated recurrent units and learns by backpropagation through time,
in NumPy on the driver, from a bounded sample of texts with a known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberstack.llm.labelled import fold
from emberstack.llm.tables import read
from emberstack.llm.words import WordScanner, text_bytes, text_slices

#: Texts to learn from, shared evenly by all languages, and words taken from each, spread over the whole text.
SAMPLE_TEXTS, SAMPLE_WORDS = 2000, 250
#: Bytes the network reads at once; longer words are cut.
PIECE = 24
UNITS = 16
STEPS, BATCH, RATE = 600, 512, 0.02
#: Numbers kept in memory for words already labelled, and word pieces labelled at once.
KEPT, BLOCK = 1 << 22, 1 << 13
UNDETERMINED = "und"

#: ASCII letters and all bytes of other characters.
LETTER_BYTE = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_ONE_OF_256 = np.eye(256, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Step(NamedTuple):
    """What one time step of a direction needs for its gradient."""

    code: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray
    new: np.ndarray
    after: np.ndarray


def read_codes(codes: np.ndarray, active: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> list[Step]:
    """States after each byte. ``codes`` is (time, word), longest word first; ``active[t]`` words have a byte at time t.

    ``inputs`` holds update gate, reset gate and candidate for each byte, ``recurrent`` the same for each unit.
    """
    units = len(recurrent)
    state, steps = np.zeros((codes.shape[1], units), np.float32), []
    for code, n in zip(codes, active.tolist(), strict=True):
        before, given = state[:n], inputs[code[:n]]
        own = before @ recurrent
        gates = _sigmoid(given[:, :2 * units] + own[:, :2 * units])
        new = np.tanh(given[:, 2 * units:] + gates[:, units:] * own[:, 2 * units:])
        state = before + gates[:, :units] * (new - before)
        steps.append(Step(code[:n], before, gates, own[:, 2 * units:], new, state))
    return steps


def read_gradient(steps: list[Step], wanted: list[np.ndarray], recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``inputs`` and ``recurrent`` from those of the states, back through time."""
    units = len(recurrent)
    slope, given = np.zeros_like(recurrent), []
    carried = np.zeros((0, units), np.float32)
    for step, own in zip(reversed(steps), reversed(wanted), strict=True):
        d = own.copy()
        d[:len(carried)] += carried
        update, reset = step.gates[:, :units], step.gates[:, units:]
        d_new = d * update * (1 - step.new ** 2)
        d_update = d * (step.new - step.before) * update * (1 - update)
        d_reset = d_new * step.recurrent * reset * (1 - reset)
        given.append(np.concatenate([d_update, d_reset, d_new], 1))
        own_slope = np.concatenate([d_update, d_reset, d_new * reset], 1)
        slope += step.before.T @ own_slope
        carried = d * (1 - update) + own_slope @ recurrent.T
    code = np.concatenate([step.code for step in reversed(steps)])
    return _ONE_OF_256[code].T @ np.concatenate(given), slope


class Pieces(NamedTuple):
    """Word pieces as byte codes (time, piece), longest first, forwards and backwards; ``order`` gives their former places."""

    forwards: np.ndarray
    backwards: np.ndarray
    length: np.ndarray
    active: np.ndarray
    order: np.ndarray

    @staticmethod
    def of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Pieces":
        order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[order], ends[order]
        length = ends - starts
        time = np.arange(length.max(initial=0))[:, None]
        at = np.minimum(time, length - 1)
        return Pieces(_SMALL[data[starts + at]], _SMALL[data[ends - 1 - at]], length, (length > time).sum(1), order)


class Network(NamedTuple):
    """Weights of both directions and of the labels; ``languages`` in the order of the labels."""

    languages: list[str]
    weights: list[np.ndarray]

    @staticmethod
    def new(languages: list[str], units: int, rng: np.random.Generator) -> "Network":
        shapes = [(256, 3 * units), (units, 3 * units), (256, 3 * units), (units, 3 * units), (2 * units, len(languages)), (1, len(languages))]
        return Network(languages, [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes])

    def label(self, pieces: Pieces) -> tuple[list[Step], list[Step], np.ndarray, np.ndarray]:
        """States of both directions, and the log probabilities (position, language) with the states they rest on.

        Positions are those of time 0 of all pieces, then of time 1 of the pieces that have one, and so on.
        """
        inputs, recurrent, inputs_back, recurrent_back, out, bias = self.weights
        ahead = read_codes(pieces.forwards, pieces.active, inputs, recurrent)
        back = read_codes(pieces.backwards, pieces.active, inputs_back, recurrent_back)
        mirrored = np.concatenate([s.after for s in back])[mirror(pieces)]
        states = np.concatenate([np.concatenate([s.after for s in ahead]), mirrored], 1)
        logits = states @ out + bias
        logits -= logits.max(1, keepdims=True)
        return ahead, back, logits - np.log(np.exp(logits).sum(1, keepdims=True)), states

    def piece_evidence(self, pieces: Pieces) -> np.ndarray:
        """Mean log probability of each language over the positions of each piece, in the pieces' former order."""
        logs = self.label(pieces)[2]
        out = np.zeros((len(pieces.length), logs.shape[1]), np.float32)
        low = 0
        for n in pieces.active.tolist():
            out[:n] += logs[low:low + n]
            low += n
        back = np.empty_like(out)
        back[pieces.order] = out / pieces.length[:, None]
        return back


def mirror(pieces: Pieces) -> np.ndarray:
    """For each position, the place of the same byte in the backward reading."""
    first = np.concatenate([[0], np.cumsum(pieces.active)])
    return np.concatenate([first[pieces.length[:n] - 1 - t] + np.arange(n) for t, n in enumerate(pieces.active.tolist())])


def slopes(network: Network, pieces: Pieces, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradient for each weight; ``language`` is that of each piece."""
    ahead, back, logs, states = network.label(pieces)
    wanted = np.concatenate([language[pieces.order][:n] for n in pieces.active.tolist()])
    rows = np.arange(len(logs))
    d = np.exp(logs)
    d[rows, wanted] -= 1
    d /= len(d)
    d_states = d @ network.weights[4].T
    units, cuts = d_states.shape[1] // 2, np.cumsum(pieces.active)[:-1]
    mirrored = np.empty((len(d), units), np.float32)
    mirrored[mirror(pieces)] = d_states[:, units:]
    return float(-logs[rows, wanted].mean()), [
        *read_gradient(ahead, np.split(d_states[:, :units], cuts), network.weights[1]),
        *read_gradient(back, np.split(mirrored, cuts), network.weights[3]), states.T @ d, d.sum(0, keepdims=True)]


def train(words: list[bytes], language: np.ndarray, count: np.ndarray, languages: list[str], steps: int = STEPS, units: int = UNITS) -> Network:
    """Learn from words with a language and a count; all languages weigh the same."""
    rng = np.random.default_rng(17)
    network = Network.new(languages, units, rng)
    if len(languages) < 2:
        return network
    data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    share = count / np.bincount(language, count)[language]
    drawn = rng.choice(len(words), (steps, BATCH), p=share / share.sum())
    mean, spread = [np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights]
    for step, own in enumerate(drawn):
        _, slope = slopes(network, Pieces.of(data, starts[own], ends[own]), language[own])
        rate = RATE * (1 - step / steps)
        for w, g, m, v in zip(network.weights, slope, mean, spread, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.99 ** (step + 1))) + 1e-6)
    return network


def word_pieces(scanner: WordScanner, data: np.ndarray, offsets: np.ndarray, rows: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document (counted from ``rows.start``) of every word piece; places count from the slice's first byte."""
    starts, ends, first = scanner.spans(data, offsets, rows)
    doc = np.repeat(np.arange(rows.stop - rows.start), np.diff(first))
    cuts = -(-(ends - starts) // PIECE)
    part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts, ends, doc = np.repeat(starts, cuts) + part * PIECE, np.repeat(ends, cuts), np.repeat(doc, cuts)
    return starts, np.minimum(starts + PIECE, ends), doc


def _sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = WordScanner(lower=True, word_byte=LETTER_BYTE)
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for rows in text_slices(offsets):
            starts, ends, doc = word_pieces(scanner, data, offsets, rows)
            first = np.searchsorted(doc, np.arange(rows.stop - rows.start + 1))
            chosen = np.concatenate([np.zeros(0, int), *(np.unique(np.linspace(a, b - 1, min(b - a, SAMPLE_WORDS)).astype(int))
                                                         for a, b in zip(first[:-1], first[1:], strict=True) if b > a)])
            part = _SMALL[data[offsets[rows.start]:offsets[rows.stop]]].tobytes()
            words = [part[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(doc[chosen] + rows.start)), pa.array(words, pa.binary())], names=["lang", "word"])


def fit(docs: DataFrame, usable: Column, texts: int = SAMPLE_TEXTS) -> Network:
    """Learn the languages of the ``usable`` rows that name one, from at most ``texts`` texts, or one per language.

    The languages, one row each, and the sampled words reach the driver. The same table gives the same network.
    """
    known = docs.where(usable & F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"))
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    if not languages:
        return Network([], [])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, texts // len(languages)))
              .select("doc_id", "lang").distinct())
    # At most ``texts`` rows, or one per language.
    sampled = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])
    words = (sampled.select("lang", "text").mapInArrow(_sample_words, "lang string, word binary")
             .groupBy("lang", "word").count().toPandas().sort_values(["lang", "word"], ignore_index=True))
    number = {name: k for k, name in enumerate(sorted(words.lang.unique()))}
    return train([bytes(w) for w in words.word], words.lang.map(number).to_numpy(int), words["count"].to_numpy(float), list(number))


class Labeller:
    """Labels word pieces, each distinct one once as long as it is kept."""

    def __init__(self, network: Network):
        self.network = network
        self.most = max(1, KEPT // len(network.languages))
        self.hashes, self.evidence = np.zeros(0, np.uint64), np.zeros((0, len(network.languages)), np.float32)

    def label(self, part: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Evidence for each language (piece, language)."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self.hashes, self.evidence = self.hashes[:0], self.evidence[:0]
        new = np.flatnonzero(~np.isin(distinct, self.hashes, assume_unique=True))
        at = first[new]
        found = [self.network.piece_evidence(Pieces.of(part, starts[at[k:k + BLOCK]], ends[at[k:k + BLOCK]])) for k in range(0, len(at), BLOCK)]
        hashes = np.concatenate([self.hashes, distinct[new]])
        order = np.argsort(hashes)
        self.hashes, self.evidence = hashes[order], np.concatenate([self.evidence, *found])[order]
        return self.evidence[np.searchsorted(self.hashes, distinct)][which]


def identify(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the probability of that language, for every row.

    Whole texts are read. Null texts and texts without a letter, and all texts if no
    language was learnt, are ``und`` with score 0. Of equally likely languages the
    first by name counts. Repeated rows each get their own result.
    """
    rows = docs.select("doc_id", F.expr("coalesce(text RLIKE '\\\\p{L}', false)").alias("letters"), F.col("text").cast("string").alias("text"))
    if not network.languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    names = np.array([*network.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, labeller = WordScanner(lower=True, word_byte=LETTER_BYTE), Labeller(network)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for rows in text_slices(offsets):
                n, part = rows.stop - rows.start, data[offsets[rows.start]:offsets[rows.stop]]
                starts, ends, doc = word_pieces(scanner, data, offsets, rows)
                evidence = labeller.label(part, scanner.span_hashes(scanner.running_hash(part), starts, ends), starts, ends)
                total = np.column_stack([np.bincount(doc, evidence[:, k], n) for k in range(len(network.languages))])
                chance = np.exp(total - total.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                letters = batch.column("letters").slice(rows.start, n).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, n), pa.array(names[np.where(letters, chance.argmax(1), len(names) - 1)], pa.string()),
                     pa.array(np.where(letters, chance.max(1), 0.0))], names=["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double")


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the languages given outside fold 0 of 5."""
    docs = read(spark, folder, "documents")
    return identify(docs, fit(docs, fold(5) != 0)).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")
