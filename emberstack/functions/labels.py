"""Scalar column functions on labels: years, file names, dates, units, species."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberstack import presets


def year_of_label(label: str, prefix: str = presets.INVENTORY_YEAR_PREFIX) -> int:
    """Year of a wide column name such as ``X2010``; anything else is an error."""
    if not label.startswith(prefix) or not label[len(prefix):].isdigit():
        raise ValueError(f"year column {label!r} is not {prefix!r} followed by digits")
    return int(label[len(prefix):])


def file_stem(col: Column) -> Column:
    """File name without its last extension (``a_1997.hdf5`` -> ``a_1997``)."""
    return F.regexp_replace(col, r"\.[^.]*$", "")


def year_from_file_name(col: Column) -> Column:
    """Second ``_`` token of the stem: ``firedm4.1_2017_beta.hdf5`` -> 2017."""
    return F.split_part(file_stem(col), F.lit("_"), F.lit(2)).cast("int")


def is_beta_file(col: Column) -> Column:
    return file_stem(col).endswith("_beta")


def per_year_unit(units: Column) -> Column:
    """Inventory unit text in Mt per year: ``ktCO2`` / ``kt CO2`` -> ``Mt CO2/yr``."""
    return F.concat(F.lit("Mt "), F.trim(F.regexp_replace(units, r"^kt", "")), F.lit("/yr"))


def clean_species_name(col: Column) -> Column:
    """``C2H6 (ethane)`` -> ``C2H6``; names with an inner space stay unchanged."""
    return F.regexp_replace(col, r"^([A-Za-z0-9_]+) *\(.*\)$", "$1")


def missing(col: Column) -> Column:
    """True where a double cell is null or NaN."""
    return col.isNull() | F.isnan(col)


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_map_sql(mapping: dict[str, str]) -> str:
    """SQL for a literal ``map<string,string>``."""
    if not mapping:
        return "CAST(map() AS MAP<STRING, STRING>)"
    return "map(" + ", ".join(f"{_sql_text(k)}, {_sql_text(v)}" for k, v in mapping.items()) + ")"


def string_map(mapping: dict[str, str]) -> Column:
    """A literal ``map<string,string>`` column."""
    return F.expr(string_map_sql(mapping))


def relabel(col: Column, mapping: dict[str, str]) -> Column:
    """Mapped label, or the label itself when the mapping has no entry."""
    if not mapping:
        return col
    return F.coalesce(F.try_element_at(string_map(mapping), col), col)


def lookup(col: Column, mapping: dict[str, str]) -> Column:
    """Mapped label, or NULL when the mapping has no entry."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(string_map(mapping), col)


def string_array_sql(values) -> str:
    return "array(" + ", ".join(_sql_text(str(v)) for v in values) + ")"


def invert_groups(groups: dict[str, tuple[str, ...] | list[str]]) -> dict[str, str]:
    """``{new: [old, ...]}`` -> ``{old: new}``; an old label in two groups is an error."""
    out: dict[str, str] = {}
    for new, olds in groups.items():
        for old in olds:
            if old in out and out[old] != new:
                raise ValueError(f"label {old!r} is merged into both {out[old]!r} and {new!r}")
            out[old] = new
    return out
