"""Inventory editions delivered as comma-separated text files, stored one row per line.

A table of lines has ``file_name``, ``line_no`` (ascending within a file) and ``line``.
The first line of each file is its header. Every file may have other columns in another
order, so fields are placed by the names in the file's own header. Only the headers, one
line per file, reach the driver; all other lines are taken apart by tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.functions.labels import year_of_label
from emberstack.runtime import fail_if_sql, sql_str
from emberstack.sources.inventory import KEY_COLUMNS

# The exported sector sheet among the delivered files, and its columns by the names used here.
SHEET_PREFIX = "sector_sheet_"
SHEET_COLUMNS = {"59_Sectors_2024": "sectors_59_2024", "Harmonization Sectors": "harmonization_sectors"}

# One field and the comma before it. A quoted field may hold commas, and quotes that are doubled.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
# Text of a missing cell besides the empty one.
MISSING = "NA"


def fields_sql(line: str = "line") -> str:
    """SQL for the fields of a line of text, without their quotes."""
    found = f"regexp_extract_all(concat(',', {line}), {sql_str(FIELD)}, 1)"
    inner = "replace(substring(f, 2, length(f) - 2), '\"\"', '\"')"
    return f"transform({found}, f -> IF(length(f) > 1 AND startswith(f, '\"') AND endswith(f, '\"'), {inner}, f))"


def placed_sql(fields: str) -> str:
    """SQL for the field at each of ``places``, with empty and ``NA`` as NULL; other text stays as it is.

    ``fields`` is bound to a name first: it would else be worked out again for every place.
    """
    return f"transform(array({fields}), f -> transform(places, p -> nullif(nullif(get(f, p), ''), '{MISSING}')))[0]"


@dataclass(frozen=True)
class DeliveredFile:
    """A delivered file by its header: name, number of the header line, and column names in order."""

    name: str
    header_no: int
    columns: tuple[str, ...]

    @property
    def gas(self) -> str:
        return self.name.split("_")[0]

    @property
    def is_sheet(self) -> bool:
        return self.name.startswith(SHEET_PREFIX)

    def position(self, column: str) -> int:
        """Place of a column that the file must have once."""
        if self.columns.count(column) != 1:
            raise ValueError(f"{self.name} has {self.columns.count(column)} columns named {column!r}")
        return self.columns.index(column)

    def years(self) -> dict[int, int]:
        """Place of each year column of an inventory file; a column that is neither key nor year is an error."""
        places = {year_of_label(c): k for k, c in enumerate(self.columns) if c not in KEY_COLUMNS}
        if len(places) + len(KEY_COLUMNS) != len(self.columns):
            raise ValueError(f"{self.name} gives a column twice")
        return places


def delivered_files(lines: DataFrame) -> list[DeliveredFile]:
    """The files of a delivery, in order of their names."""
    headers = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h"))
    rows = headers.selectExpr("file_name", "h.line_no", f"{fields_sql('h.line')} AS columns").collect()
    return sorted((DeliveredFile(r.file_name, r.line_no, tuple(r.columns)) for r in rows), key=lambda f: f.name)


def inventory_files(files: Sequence[DeliveredFile], gases: Sequence[str] = presets.GASES) -> list[DeliveredFile]:
    """The files with inventory rows; a gas of ``gases`` without a file fails the job."""
    found = [f for f in files if not f.is_sheet]
    missing = sorted(set(gases) - {f.gas for f in found})
    if missing:
        raise ValueError(f"the delivery has no file for {', '.join(missing)}")
    return found


def delivered_fields(lines: DataFrame, layout: Sequence[tuple[DeliveredFile, list[int]]]) -> DataFrame:
    """The lines below the headers of some files, with their fields and each file's own ``places``.

    Returns ``file_name, line_no, line, fields, n_columns, places``.
    """
    rows = [(f.name, f.header_no, len(f.columns), places) for f, places in layout]
    table = lines.sparkSession.createDataFrame(rows, "file_name string, header_no long, n_columns int, places array<int>")
    # One row per file, made from the headers just read.
    return (lines.join(F.broadcast(table), "file_name").where("line_no > header_no")
            .selectExpr("file_name", "line_no", "line", f"{fields_sql()} AS fields", "n_columns", "places"))


def _placed(rows: DataFrame) -> DataFrame:
    """One array per line with the text at each of its places; NULL where missing."""
    checked = fail_if_sql("size(fields) != n_columns", "a delivered line has another number of fields than its header", "fields")
    return rows.selectExpr(f"{placed_sql(checked)} AS cells")


def inventory_rows(lines: DataFrame, files: Sequence[DeliveredFile]) -> DataFrame:
    """All rows of some inventory files, wide by year: ``em, country, sector, units, X<year>...``.

    There is a column for each year of any file; it is NULL for the rows of files without that year.
    """
    years = sorted({y for f in files for y in f.years()})
    layout = [(f, [f.position(c) for c in KEY_COLUMNS] + [f.years().get(y, -1) for y in years]) for f in files]
    names = [*KEY_COLUMNS, *[f"{presets.INVENTORY_YEAR_PREFIX}{y}" for y in years]]
    cells = [f"cells[{k}] AS {n}" if k < len(KEY_COLUMNS) else f"CAST(cells[{k}] AS DOUBLE) AS {n}" for k, n in enumerate(names)]
    return _placed(delivered_fields(lines, layout)).selectExpr(*cells)


def sheet_rows(lines: DataFrame, files: Sequence[DeliveredFile], columns: dict[str, str] = SHEET_COLUMNS) -> DataFrame:
    """The rows of the delivered sector sheet, with the wanted ``columns`` under their new names."""
    sheets = [f for f in files if f.is_sheet]
    if not sheets:
        raise ValueError("the delivery has no sector sheet")
    rows = _placed(delivered_fields(lines, [(f, [f.position(c) for c in columns]) for f in sheets]))
    return rows.selectExpr(*[f"cells[{k}] AS {name}" for k, name in enumerate(columns.values())])


# ---------------------------------------------------------------------------
# Checking a delivery before it is used


def checked_lines(lines: DataFrame, files: Sequence[DeliveredFile]) -> DataFrame:
    """Every line of some inventory files with ``damaged`` and ``n_missing``, its missing year cells.

    A line is damaged if it has another number of fields than its header, or a year cell that is neither
    missing nor a number. Returns ``file_name, line_no, line, damaged, n_missing``.
    """
    rows = delivered_fields(lines, [(f, sorted(f.years().values())) for f in files])
    cells = rows.selectExpr("file_name", "line_no", "line", "size(fields) != n_columns AS cut",
                            f"{placed_sql('fields')} AS cells")
    return cells.selectExpr("file_name", "line_no", "line",
                            "cut OR exists(cells, c -> c IS NOT NULL AND try_cast(c AS DOUBLE) IS NULL) AS damaged",
                            "size(filter(cells, c -> c IS NULL)) AS n_missing")


def delivery_report(checked: DataFrame, files: Sequence[DeliveredFile]) -> DataFrame:
    """Per inventory file: first and last year, lines, damaged lines, and missing year cells of the others."""
    counts = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("damaged").alias("n_damaged"),
        F.expr("sum(IF(damaged, 0, n_missing))").alias("n_missing"))
    years = [(f.name, min(f.years(), default=None), max(f.years(), default=None)) for f in files]
    listed = checked.sparkSession.createDataFrame(years, "file_name string, first_year int, last_year int")
    return listed.join(counts, "file_name", "left").fillna(0, ["n_rows", "n_damaged", "n_missing"])


def check_delivery(lines: DataFrame, damaged_path: str) -> DataFrame:
    """``delivery_report`` of all inventory files; damaged lines are written to the new folder ``damaged_path``.

    They keep their file name, line number and text, and never fail the job.
    """
    files = inventory_files(delivered_files(lines), gases=())
    checked = checked_lines(lines, files)
    checked.where("damaged").select("file_name", "line_no", "line").write.parquet(damaged_path)
    return delivery_report(checked, files)
