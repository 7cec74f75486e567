"""The emission-factor text table, stored one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.runtime import fail_if_sql


def factor_header(lines: DataFrame, header_line: int = presets.FACTOR_HEADER_LINE,
                  fire_types=presets.FIRE_TYPES) -> list[str]:
    """Fire types named by the header line, which must read ``# SPECIE <types...>``."""
    found = lines.where(F.col("line_no") == header_line).select("line").collect()
    if len(found) != 1:
        raise ValueError(f"the factor table has no header at line {header_line}")
    tokens = found[0].line.split()
    marker = list(presets.FACTOR_HEADER_MARKER)
    if tokens[: len(marker)] != marker:
        raise ValueError(f"line {header_line} of the factor table lacks the marker {' '.join(marker)!r}")
    types = tokens[len(marker):]
    unknown = [t for t in types if t not in fire_types]
    if not types or unknown or len(set(types)) != len(types):
        raise ValueError(f"the factor table header names unexpected fire types: {types}")
    return types


def factor_table_long(lines: DataFrame, header_line: int = presets.FACTOR_HEADER_LINE,
                      fire_types=presets.FIRE_TYPES) -> DataFrame:
    """One factor per species and fire type, in grams per kilogram of dry matter.

    Data lines are those that are not blank and do not start with ``#``
    after leading white space; each must hold the species and one number
    per header fire type. Returns ``em, sector, factor``.
    """
    types = factor_header(lines, header_line, fire_types)
    text = "trim(regexp_replace(line, '^\\\\s+|\\\\s+$', ''))"
    data = lines.where(f"{text} != '' AND NOT startswith({text}, '#')")
    tokens = f"split({text}, '\\\\s+')"
    checked = fail_if_sql(f"size({tokens}) != {len(types) + 1}",
                          f"a factor line does not hold a species and {len(types)} numbers", tokens)
    header = "array(" + ", ".join(f"'{t}'" for t in types) + ")"
    return data.selectExpr(f"{checked} AS tokens").selectExpr(
        "tokens[0] AS em",
        f"inline(arrays_zip({header}, slice(tokens, 2, {len(types)})))",
    ).selectExpr("em", "`0` AS sector", "CAST(`1` AS DOUBLE) AS factor")
