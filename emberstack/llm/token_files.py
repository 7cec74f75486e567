"""Token ids in files that give access to any single token.

Ids are split into chunks of eight bits. Level 0 holds the lowest chunk of every
id; a bitmap says which ids go on, and the next level holds the next chunk of
those only. A rank directory counts the set bits ahead of every ``RANK_STEP``
places, so the chunks of one id are found without decoding others.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.files import checked_folder, one_task_each, read_whole, write_new
from emberstack.llm.tables import read, saved
from emberstack.llm.words import text_bytes, text_slices
from emberstack.runtime import new_run_dir

MAGIC = b"TOKDAC01"
RANK_STEP = 512
FILE_TOKENS = 8_000_000
END_ID = 0
#: Pieces of text whose ids a worker remembers, about 150 bytes each.
REMEMBERED = 1_000_000
#: Letters of Latin, Greek and Cyrillic script, at most two bytes each.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ"
_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch


def _endings(characters: Iterable[str]) -> np.ndarray:
    """Which pairs of bytes end one of these characters."""
    return np.isin(np.arange(1 << 16), [int.from_bytes(c.encode()[-2:]) for c in characters])


_LETTER = _endings(re.findall(f"[{_LETTERS}]", "".join(map(chr, range(128, 0x800)))))
_WIDE_SPACE = _endings(c for c in map(chr, range(128, 0xD800)) if c.isspace())


def pack(ids: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> bytes:
    """One file: ids, and for each document its id and the place of its first token."""
    sections = [np.asarray(docs, np.int64), np.asarray(starts, np.int64)]
    rest = np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(more, dtype=np.int64)])[:-1:RANK_STEP] if len(more) else np.zeros(0)
        sections += [(rest & 255).astype(np.uint8), bits, ranks.astype(np.uint32)]
        if not more.any():
            break
        rest = rest[more] >> 8
    head = np.array([len(ids), len(sections), *[s.nbytes for s in sections]], np.int64)
    return b"".join([MAGIC, head.tobytes(), *[s.tobytes() for s in sections]])


class TokenFile:
    """A packed file: ``file[i]`` is token i, ``decode()`` all tokens."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.size, n = np.frombuffer(data, np.int64, 2, 8).tolist()
        cuts = (24 + 8 * n + np.concatenate([[0], np.cumsum(np.frombuffer(data, np.int64, n, 24))])).tolist()
        part = [memoryview(data)[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        self.docs, self.starts = np.frombuffer(part[0], np.int64), np.frombuffer(part[1], np.int64)
        self.levels = [(np.frombuffer(part[k], np.uint8), np.frombuffer(part[k + 1], np.uint8), np.frombuffer(part[k + 2], np.uint32))
                       for k in range(2, n, 3)]

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        out = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            out |= int(chunks[i]) << (8 * k)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i - i % RANK_STEP
            ahead = np.unpackbits(bits[block >> 3:(i >> 3) + 1], bitorder="little")[:i - block]
            i = int(ranks[i // RANK_STEP]) + int(ahead.sum())
        return out

    def decode(self) -> np.ndarray:
        out = np.zeros(self.size, np.uint32)
        at = np.arange(self.size)
        for k, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * k)
            at = at[np.unpackbits(bits, count=len(at), bitorder="little").astype(bool)]
        return out


def piece_starts(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Places in UTF-8 texts where a byte-level tokenizer surely starts a new word.

    Text i is ``data[cuts[i]:cuts[i + 1]]``. Such places are the start of a text
    or of a run of white space, the character after a lone line end or tab, and
    ASCII punctuation after a letter or digit.
    """
    space, blank = (data == 32) | (data - 9 < 5), (data == 9) | (data == 10) | (data == 13)
    alnum, wide = ((data | 32) - 97 < 26) | (data - 48 < 10), data > 127
    sign = (data > 32) & (data < 127) & ~alnum
    first = np.zeros(len(data), bool)
    first[1:] = (space[1:] & ~space[:-1]) | (sign[1:] & (alnum | wide)[:-1])
    # After a character outside ASCII, it depends on the character.
    at = np.flatnonzero(first[1:] & wide[:-1]) + 1
    pair = data[at - 2].astype(np.uint16) << 8 | data[at - 1]
    first[at] = np.where(space[at], ~_WIDE_SPACE[pair], _LETTER[pair])
    # Bytes 195 to 223 begin characters that are no white space.
    first[1:] |= (first & blank)[:-1] & (alnum | sign | ((data > 194) & (data < 224)))[1:]
    first[cuts[:-1][np.diff(cuts) > 0]] = True
    return np.flatnonzero(first)


class Encoder:
    """Ids of whole texts by a byte-level BPE tokenizer, with its answers for repeated words remembered.

    Texts are cut where the tokenizer starts a new word anyway, and each distinct
    piece is encoded once. A piece of letters alone is one word, so it goes to the
    tokenizer's BPE model directly. Texts that hold an added token, and all texts
    of tokenizers that split or change them in another way, are encoded in one go.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize, split = self.tokenizer.model.tokenize, self.tokenizer.pre_tokenizer
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.normalizer is None and isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space:
            self.whole = re.compile(b"|".join(added) or b"(?!)").search
            # The character by which the model knows each byte of a word.
            names = {byte: name for c in map(chr, range(32, 0x800)) for byte, name in zip(c.encode(), split.pre_tokenize_str(c)[0][0], strict=True)}
            self.names = "".join(names.get(byte, chr(byte)) for byte in range(256))
        else:
            self.whole = re.compile(b"").search
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.used = np.zeros(1 << 16, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        words, others = [], []
        for piece in pieces:
            (words if _WORD(piece) else others).append(piece)
        for low in range(0, len(words), 4096):
            part = words[low:low + 4096]
            named = codecs.charmap_decode("\n".join(part).encode(), "strict", self.names)[0].split("\n")
            self._remember(part, [[t.id for t in self.tokenize(word)] for word in named])
        for low in range(0, len(others), 4096):
            part = others[low:low + 4096]
            self._remember(part, [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)])

    def _remember(self, pieces: list[str], ids: list[list[int]]) -> None:
        sizes = np.array([len(x) for x in ids])
        n, total = len(self.known), int(sizes.sum())
        while self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while n + len(pieces) > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        self.flat[self.used:self.used + total] = np.fromiter(chain.from_iterable(ids), np.uint32, total)
        self.sizes[n:n + len(pieces)] = sizes
        self.starts[n:n + len(pieces)] = self.used + np.cumsum(sizes) - sizes
        self.used += total
        self.known.update(zip(pieces, range(n, n + len(pieces)), strict=True))

    def _by_pieces(self, data: np.ndarray, cuts: np.ndarray) -> list[np.ndarray]:
        starts = piece_starts(data, cuts)
        places = pa.py_buffer(np.append(starts, len(data)))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, places, pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self._forget()
        at = list(map(self.known.get, distinct))
        if None in at:
            self._learn([p for p, k in zip(distinct, at, strict=True) if k is None])
            at = list(map(self.known.get, distinct))
        at = np.array(at, np.int64)[pieces.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.cumsum(np.append(0, sizes))
        ids = self.flat[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.searchsorted(starts, cuts[1:-1])])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null is empty."""
        data, offsets = text_bytes(texts)
        for rows in text_slices(offsets):
            cuts = offsets[rows.start:rows.stop + 1]
            if not self.whole(data[cuts[0]:cuts[-1]]):
                yield from self._by_pieces(data[cuts[0]:cuts[-1]], cuts - cuts[0])
                continue
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if self.whole(data[low:high]):
                    yield np.array(self.tokenizer.encode(data[low:high].tobytes().decode(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield from self._by_pieces(data[low:high], np.array([0, high - low]))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's own encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _write_batches(tokenizer: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer).encode, 0
        end, ids, docs, total = np.array([end_id], np.uint32), [], [], 0

        def file() -> pa.RecordBatch:
            starts = np.cumsum([0, *[len(x) for x in ids]])[:-1]
            name = write_new(folder, ".tok", pack(np.concatenate(ids), np.array(docs, np.int64), starts))
            return pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()], "number": [number], "name": [name], "n_tokens": [total]})

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")), strict=True):
                ids.append(np.concatenate([text, end]))
                docs.append(doc)
                total += len(ids[-1])
                if total >= FILE_TOKENS:
                    yield file()
                    ids, docs, total, number = [], [], 0, number + 1
        if ids:
            yield file()
    return run


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts into token files under ``folder``, by ascending ``doc_id``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on every machine.
    Each text ends with ``end_id``; null texts consist of it alone. Rows without
    an id are left out, since they have no place in the order. Columns of the
    result, one row per file: ``name``, ``start`` (tokens in all files before) and
    ``n_tokens``.
    """
    folder = checked_folder(folder)
    ordered = (docs.where("doc_id IS NOT NULL").selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = saved(ordered.mapInArrow(_write_batches(tokenizer, folder, end_id), "task long, number long, name string, n_tokens long"), "token-files")
    # One row per file of millions of tokens.
    return files.selectExpr("name", "n_tokens", "coalesce(sum(n_tokens) OVER (ORDER BY task, number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch.column("name").to_pylist(), batch.column("start").to_pylist(), strict=True):
            file = TokenFile(read_whole(name))
            ids, cuts = file.decode().astype("<u4"), [*file.starts.tolist(), len(file)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": file.docs, "start": file.starts + start, "n_tokens": np.diff(cuts),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64())})


def token_checksums(files: DataFrame) -> DataFrame:
    """Per document of token files: ``doc_id``, ``start``, ``n_tokens`` and the checksum of its ids."""
    return (one_task_each(files.select("name", "start"))
            .mapInArrow(_read_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the files.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_checksums(write_tokens(read(spark, folder, "documents"), tokenizer, new_run_dir(spark, "tokens")))
