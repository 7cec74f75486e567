"""Emission factors: VOC species weights, the NMVOC composite, per-DM factors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.functions.labels import clean_species_name, string_array_sql
from emberstack.runtime import fail_if_sql


def check_voc_basis(voc_basis: str) -> str:
    if voc_basis not in presets.VOC_BASES:
        raise ValueError(f"unknown VOC basis {voc_basis!r}; use one of {list(presets.VOC_BASES)}")
    return voc_basis


def voc_species_clean(species: DataFrame) -> DataFrame:
    """Species flagged exactly ``y``, with cleaned names and weights on both bases.

    ``weight_voc`` is 1 (mass of VOC); ``weight_c`` is carbon / molecular
    weight (mass of carbon), NULL when either is missing or the molecular
    weight is 0. Returns ``species, em, weight_voc, weight_c``.
    """
    return species.where("nmvoc = 'y'").select(
        "species", clean_species_name(F.col("species")).alias("em"),
        F.expr("1.0D AS weight_voc"),
        F.expr("CAST(try_divide(carbon_weight, molecular_weight) AS DOUBLE) AS weight_c"))


def composite_factor(factors: DataFrame, weights: DataFrame) -> DataFrame:
    """NMVOC factor per fire type as the weighted sum of VOC species factors.

    Species on one side only, and NULL weights, add nothing; a fire type with
    no matching species gives 0. Returns ``sector, factor_voc, factor_c``.
    """
    joined = factors.join(weights.select("em", "weight_voc", "weight_c"), "em", "left")
    return joined.groupBy("sector").agg(
        F.expr("coalesce(sum(weight_voc * factor), 0.0D) AS factor_voc"),
        F.expr("coalesce(sum(weight_c * factor), 0.0D) AS factor_c"))


def replace_species(factors: DataFrame, composite: DataFrame, name: str = "NMVOC",
                    column: str = "factor_voc") -> DataFrame:
    """Put the composite factor in place of any row of species ``name``."""
    built = composite.selectExpr(f"'{name}' AS em", "sector", f"{column} AS factor")
    return factors.where(f"em != '{name}'").unionByName(built)


def per_dry_matter(factors: DataFrame, gases: Sequence[str] = presets.GASES,
                   base: str = presets.DRY_MATTER) -> DataFrame:
    """kg of each gas per kg of dry matter: gas factor / ``base`` factor per fire type.

    One row per gas and fire type; NULL where the base factor is 0. A gas
    (or the base) missing from ``factors`` fails the job.
    """
    base_rows = factors.where(f"em = '{base}'").selectExpr("sector", "factor AS _base")
    sectors = factors.select("sector").distinct()
    grid = sectors.selectExpr(f"explode({string_array_sql(gases)}) AS em", "sector")
    joined = (grid.join(factors, ["em", "sector"], "left")
              .join(base_rows, "sector", "left"))
    factor = fail_if_sql("factor IS NULL", f"an output gas has no emission factor (gases {list(gases)})", "factor")
    base_col = fail_if_sql("_base IS NULL", f"the factor table has no {base} row", "_base")
    return joined.selectExpr("em", "sector", f"CAST(try_divide({factor}, {base_col}) AS DOUBLE) AS factor")


def apply_factors(activity: DataFrame, factors: DataFrame, value: str = "value",
                  scale: float = 1.0) -> DataFrame:
    """Activity (per fire type) x factor, one output row per gas.

    ``factors`` from ``per_dry_matter`` holds one row per output gas and
    header fire type (at most 10 x 6), so it is broadcast.
    """
    f = F.broadcast(factors.selectExpr("em", "sector", "factor AS _factor"))
    out = activity.join(f.withColumnRenamed("sector", "fire_type"), "fire_type")
    others = [f"`{c}`" for c in activity.columns if c != value] + ["em"]
    return out.selectExpr(*others, f"{value} * _factor * {float(scale)!r} AS {value}")
