"""Web pages in seekable Zstandard bundles of WARC records.

A bundle is a series of independent Zstandard frames, each with a few records, and
ends with a seek table in the Zstandard seekable format: any WARC tool can read the
whole file, and one record can be read by decompressing its frame alone. An index
maps each record's id to its file, frame and place in the frame. Of pages with
equal payloads one is stored, the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.files import checked_folder, one_task_each, read_range, read_whole, write_new
from emberstack.llm.tables import read, saved
from emberstack.runtime import new_run_dir

FRAME_BYTES = 256 << 10
FILE_BYTES = 64 << 20
#: Values of the Zstandard seekable format: skippable frame, and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def record_id(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def page_of(record: str) -> int:
    return int(record.removeprefix("<urn:x-page:").removesuffix(">"))


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record with its HTTP headers only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def _headers(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", start)
    return dict(line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]), end + 4


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of decompressed WARC data; a stored payload must agree with its digest."""
    at = 0
    while at < len(data):
        head, block = _headers(data, at)
        at = block + int(head["Content-Length"]) + 4
        http, body = _headers(data, block)
        payload, digest = data[body:at - 4], head["WARC-Payload-Digest"].removeprefix("sha1:")
        stored = head["WARC-Type"] == "response"
        if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield {"page_id": page_of(head["WARC-Record-ID"]), "url": unquote(head["WARC-Target-URI"]) if "WARC-Target-URI" in head else None,
               "payload": payload if stored else None, "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
               "record_type": head["WARC-Type"], "refers_to": page_of(head["WARC-Refers-To"]) if "WARC-Refers-To" in head else None}


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Compressed and plain size of every frame, as a frame that decompressors skip."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_frame(name: str, frame: int) -> bytes:
    """One decompressed frame of a bundle, found through the seek table at its end."""
    import zstandard

    count, _, magic = struct.unpack("<IBI", read_range(name, -9, 9))
    if magic != SEEKABLE or not 0 <= frame < count:
        raise ValueError(f"no frame {frame} in {name}")
    sizes = list(struct.iter_unpack("<II", read_range(name, -9 - 8 * count, 8 * count)))
    start = sum(packed for packed, _ in sizes[:frame])
    return zstandard.ZstdDecompressor().decompress(read_range(name, start, sizes[frame][0]), max_output_size=max(1, sizes[frame][1]))


def _write_batches(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)
        data, frames, places, open_frame, plain = [], [], [], [], 0

        def close_frame() -> None:
            nonlocal open_frame, plain
            if open_frame:
                data.append(packer.compress(b"".join(open_frame)))
                frames.append((len(data[-1]), plain))
                open_frame, plain = [], 0

        def close_file() -> pa.RecordBatch:
            nonlocal data, frames, places
            close_frame()
            name = write_new(folder, ".warc.zst", b"".join([*data, seek_table(frames)]))
            index = pa.RecordBatch.from_pydict({
                "page_id": pa.array([p[0] for p in places], pa.int64()), "name": [name] * len(places), "frame": pa.array([p[1] for p in places], pa.int64()),
                "offset": pa.array([p[2] for p in places], pa.int64()), "size": pa.array([p[3] for p in places], pa.int64())})
            data, frames, places = [], [], []
            return index

        for batch in batches:
            for page, url, html, refers_to in zip(*[batch.column(c) for c in ("page_id", "url", "html", "refers_to")], strict=True):
                record = warc_record(page.as_py(), url.as_py(), html.as_py(), refers_to.as_py(), date)
                places.append((page.as_py(), len(frames), plain, len(record)))
                open_frame.append(record)
                plain += len(record)
                if plain >= FRAME_BYTES:
                    close_frame()
                    if sum(len(d) for d in data) >= FILE_BYTES:
                        yield close_file()
        if places:
            yield close_file()
    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record per page into bundles under ``folder`` and return their index.

    ``pages`` needs ``page_id`` (a whole number), ``url`` and ``html``; null html is an
    empty payload. Of pages with equal payloads of at least ``least_bytes`` bytes, the
    one with the largest id is stored and the others refer to it; repeated rows of
    that page are each stored. Pages without an id are left out, since no record
    could name them. Index columns: ``page_id``, ``name``, ``frame``, ``offset``
    (within the decompressed frame) and ``size``.
    """
    folder = checked_folder(folder)
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = (pages.where("page_id IS NOT NULL").selectExpr(
        "CAST(page_id AS long) AS page_id", "CAST(url AS string) AS url", "CAST(coalesce(CAST(html AS string), '') AS binary) AS html"))
    payloads = pages.where(f"octet_length(html) >= {least_bytes}").selectExpr("page_id", "sha1(html) AS digest")
    stored = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = payloads.join(stored, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    records = (pages.withColumn("digest", F.expr("sha1(html)")).join(revisits, ["page_id", "digest"], "left")
               .select("page_id", "url", "html", "refers_to"))
    return saved(records.mapInArrow(_write_batches(folder, date), "page_id long, name string, frame long, offset long, size long"), "archive-index")


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zstandard

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for name in batch.column("name").to_pylist():
            data = read_whole(name)
            count = struct.unpack("<IBI", data[-9:])[0]
            at = 0
            for packed, plain in struct.iter_unpack("<II", data[-9 - 8 * count:-9]):
                frame = zstandard.ZstdDecompressor().decompress(data[at:at + packed], max_output_size=max(1, plain))
                at += packed
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in schema.names} for r in parse_records(frame)], schema=schema)


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the bundles that an index names, without their payloads."""
    return (one_task_each(index.select("name").distinct())
            .mapInArrow(_read_batches, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def web_archives_query(spark: SparkSession, folder: str) -> DataFrame:
    """One record per page, read back from the bundles they were written to."""
    return read_archives(write_archives(read(spark, folder, "pages"), new_run_dir(spark, "archives")))
