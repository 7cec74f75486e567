"""Unit labels and conversions by join to small factor tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberstack.functions.labels import lookup
from emberstack.runtime import fail_if

# Mass prefixes of the units the jobs convert between, in kilograms.
MASS_IN_KG = {"g": 1e-3, "kg": 1.0, "t": 1e3, "kt": 1e6, "Mt": 1e9, "Gt": 1e12}


def attach_units(df: DataFrame, units: dict[str, str], key: str = "em", unit: str = "unit") -> DataFrame:
    """Add ``unit`` by ``key``; NULL where the table has no entry."""
    return df.withColumn(unit, lookup(F.col(key), units))


def override_units(df: DataFrame, units: dict[str, str], key: str = "em", unit: str = "unit") -> DataFrame:
    """Replace the unit label by the table's; values are not rescaled."""
    return attach_units(df.drop(unit), units, key, unit)


def convert_unit(df: DataFrame, to: Callable[[Column], Column], unit: str = "unit",
                 value: str = "value") -> DataFrame:
    """Rescale each row to the unit ``to(unit)`` gives and update its label.

    Both labels must start with a known mass prefix followed by a space or
    the species (``kt CO2``, ``ktCO2``, ``Mt CO2/yr``); other labels fail
    the job. NULL units pass through unscaled.
    """
    prefixes = sorted(MASS_IN_KG, key=len, reverse=True)
    pattern = "^(" + "|".join(prefixes) + ")"
    old_prefix = F.regexp_extract(F.col(unit), pattern, 1)
    new_unit = to(F.col(unit))
    new_prefix = F.regexp_extract(new_unit, pattern, 1)
    table = {f"{a}>{b}": str(MASS_IN_KG[a] / MASS_IN_KG[b]) for a in MASS_IN_KG for b in MASS_IN_KG}
    factor = lookup(F.concat(old_prefix, F.lit(">"), new_prefix), table).cast("double")
    checked = fail_if(F.col(unit).isNotNull() & factor.isNull(),
                      "unit conversion between incompatible units", factor)
    return df.withColumns({
        value: F.when(F.col(unit).isNull(), F.col(value)).otherwise(F.col(value) * checked),
        unit: new_unit,
    })
