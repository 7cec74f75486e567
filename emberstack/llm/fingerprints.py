"""Document fingerprints by winnowing, as a DataFrame plan without Python functions.

Every run of ``GRAM`` characters is hashed. Of every ``WINDOW`` neighbouring hashes the
smallest is kept, the rightmost among equals, with its position. Two texts that
share ``GRAM + WINDOW - 1`` characters in a row therefore share a kept hash, whatever
stands around them and whether or not the text has spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.llm.tables import read

GRAM = 24
WINDOW = 64
#: Characters that one window of hashes rests on.
REACH = GRAM + WINDOW - 1


def with_marks(df: DataFrame, text: str, into: str) -> DataFrame:
    """Adds ``into``, the distinct marks of ``text`` by position: hash (32 bits) and position packed as one long.

    Positions count characters down from 2^31 - 1, so that the smallest mark is the smallest
    hash and, among equals, the rightmost. Texts of fewer than ``WINDOW`` runs have one
    window; null and empty texts have none.
    """
    # Four bytes a character, so that any run is found without counting characters from the start.
    runs = f"slice(sequence(0, greatest(0, octet_length(codes) div 4 - {GRAM})), 1, octet_length(codes) div 4)"
    run = f"substring(codes, 4 * i + 1, {4 * GRAM})"
    df = df.withColumn(into, F.expr(
        f"transform(array(encode(coalesce({text}, ''), 'UTF-32')), codes -> transform({runs}, i -> "
        f"shiftleft(xxhash64({run}) & 4294967295L, 31) | (2147483647L - i)))[0]"))
    seen = 1
    while seen < WINDOW:  # each step joins the minima of two neighbouring stretches
        step = min(seen, WINDOW - seen)
        df = df.withColumn(into, F.expr(f"zip_with({into}, slice({into}, {step + 1}, size({into})), (a, b) -> least(a, b))"))
        seen += step
    return df.withColumn(into, F.expr(f"array_distinct(slice({into}, 1, greatest(1, size({into}) - {WINDOW - 1})))"))


def positions(marks: str) -> str:
    """The positions of marks, in characters from 0."""
    return f"transform({marks}, m -> int(2147483647L - (m & 2147483647L)))"


def first_marks(marks: str, chars: str) -> str:
    """Those marks that the first ``chars`` characters of a longer text have by themselves; none if they hold no window."""
    last = f"filter({marks}, m -> 2147483647L - (m & 2147483647L) BETWEEN {chars} - {REACH} AND {chars} - {GRAM})"
    return f"CASE WHEN {chars} < {REACH} THEN slice({marks}, 1, 0) ELSE slice({marks}, 1, int(array_position({marks}, array_min({last})))) END"


def hashes(marks: str) -> str:
    """The hashes of marks, in text order."""
    return f"transform({marks}, m -> shiftright(m, 31))"


def likeness(a: str, b: str) -> str:
    """Shared part of two arrays of distinct hashes, from 0 to 1; 1 where both are empty."""
    return f"CASE WHEN size({a}) + size({b}) = 0 THEN 1D ELSE size(array_intersect({a}, {b})) / size(array_union({a}, {b})) END"


def _with_neighbours(docs: DataFrame) -> tuple[DataFrame, str]:
    """Deals documents into ranges of ids, and a copy of each range's first one to the range before.

    Returns the rows and a window over each range in which the next row is the next
    document; the first document of all follows the last. Copies have ``guest`` true.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = ", ".join(f"{k / parts}" for k in range(1, parts))
    ends = docs.selectExpr(f"approx_percentile(doc_id, array({share}), {20 * parts}) AS cuts", "min(doc_id) AS low", "count_if(doc_id IS NULL) AS nulls").first()
    cuts = sorted({c for c in ends.cuts or [] if c > ends.low})
    steps = ", ".join(str(1 << k) for k in reversed(range(max(1, len(cuts).bit_length()))))
    known = f"array({', '.join(f'{c}L' for c in cuts)})" if cuts else "CAST(array() AS array<bigint>)"
    first = "doc_id IS NULL" if ends.nulls or ends.low is None else f"doc_id = {ends.low}"
    dealt = (docs.withColumn("part", F.expr(f"aggregate(array({steps}), 0, (at, step) -> CASE WHEN get({known}, at + step - 1) <= doc_id THEN at + step ELSE at END)"))
             .withColumn("place", F.expr(
                 f"CASE WHEN {first} THEN array(struct(part, 0 AS turn, false AS guest), struct({len(cuts)} AS part, 1 AS turn, true AS guest)) "
                 f"WHEN array_contains(slice({known}, greatest(1, part), 1), doc_id) THEN array(struct(part, 0 AS turn, false AS guest), struct(part - 1 AS part, 0 AS turn, true AS guest)) "
                 "ELSE array(struct(part, 0 AS turn, false AS guest)) END"))
             .select("doc_id", "text", F.explode_outer("place").alias("place")).select("doc_id", "text", "place.*"))
    return dealt, "(PARTITION BY part ORDER BY turn, doc_id NULLS FIRST, guest, text)"


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, and how alike they are.

    The edited text has its last quarter of characters replaced by as many from
    the beginning of the next document, by ascending id; the first follows the
    last. ``docs`` needs ``doc_id`` (a whole number) and ``text``. Null texts are
    empty; rows without an id come first; rows that share an id follow each other
    by text. ``marks`` holds every kept hash of the text with its position, in characters from 0.
    """
    rows, window = _with_neighbours(docs.selectExpr("doc_id", "coalesce(CAST(text AS string), '') AS text"))
    rows = rows.selectExpr("*", f"coalesce(lead(text) OVER {window}, text) AS next_text", "CAST(char_length(text) AS long) AS n_chars")
    rows = rows.selectExpr("*", "int(n_chars - n_chars div 4) AS kept", "left(next_text, int(n_chars div 4)) AS added")
    rows = with_marks(rows.withColumn("edited", F.expr("concat(left(text, kept), added)")), "text", "marks")
    # Only windows across the edit are new. The others are those of the text itself or of the next one.
    rows = rows.selectExpr("part", "turn", "guest", "doc_id", "text", "n_chars", "sha2(edited, 256) AS edited_sha256", "kept", "char_length(added) AS added", "marks",
                           f"substring(edited, greatest(0, kept - {REACH}) + 1, least(kept, {REACH}) + {REACH}) AS seam")
    rows = with_marks(rows.selectExpr("*", f"coalesce(lead(marks) OVER {window}, marks) AS next_marks").where("NOT guest"), "seam", "seam_marks")
    rows = rows.withColumn("edited_marks", F.expr(f"concat({first_marks('marks', 'kept')}, seam_marks, {first_marks('next_marks', 'added')})"))
    rows = rows.selectExpr("doc_id", "n_chars", "edited_sha256", f"{hashes('marks')} AS marks", f"{positions('marks')} AS positions",
                           *[f"array_distinct({hashes(m)}) AS {name}" for m, name in (("marks", "own"), ("edited_marks", "other"), ("next_marks", "following"))])
    as_text = "array_join(transform({}, h -> hex(h)), '.')"
    return rows.selectExpr("doc_id", "n_chars", "edited_sha256", f"{as_text.format('own')} AS fingerprint", f"{as_text.format('other')} AS edited_fingerprint",
                           f"{likeness('own', 'other')} AS near_edited", f"{likeness('own', 'following')} AS near_next",
                           "arrays_zip(marks, positions) AS marks")


def fingerprints_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, next to those of their edited texts."""
    return compare_with_edits(read(spark, folder, "documents"))
