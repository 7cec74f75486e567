"""Histories that put the national inventory and open fires together.

Rows of both releases are put on common labels: gas (inventory names, so
fire ``Sulfur`` and ``VOC`` become ``SO2`` and ``NMVOC``), country, sector
(inventory harmonized sectors and the four fire sectors are disjoint) and
unit in Mt per year. Fire NOx is mass of NO while the inventory counts NO2,
so fire NOx is converted to NO2 mass before the two are put side by side.
``source`` tells the origin. Countries that the inventory reports together
are merged in the fire rows too; World rows of each source are kept as they are.

Where the two are added up, inventory rows for field burning of crop residue are
left out, because the fire files cover it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack import presets
from emberstack.functions.labels import string_array_sql, string_map_sql
from emberstack.plans import fire as fire_plan
from emberstack.plans import inventory as inv_plan
from emberstack.runtime import new_run_dir
from emberstack.sources.inventory import KEY_COLUMNS, explode_year_array, selected_years, scan_wide_csv, year_array_sql
from emberstack.sources.lookups import sector_pairs
from emberstack.sources.sinks import pivot_years, write_wide_csv

# Fire NOx is counted as NO; times this ratio of molar masses it is NO2 mass.
NO2_PER_NO = 46 / 30
# Code of inventory sectors for field burning of crop residue: the text before the first "_".
FIELD_BURNING = "3F"
FIELD_BURNING_TYPE = "AGRI"

COLUMNS = ["source", "country", "gas", "sector", "unit", "year", "value"]


def merged_country_sql(country: str = "country") -> str:
    merged = string_map_sql({code: name for name, codes in presets.COUNTRY_MERGES.items() for code in codes})
    return f"coalesce(try_element_at({merged}, {country}), {country})"


def fire_rows(release: DataFrame) -> DataFrame:
    names = string_map_sql({v: k for k, v in presets.FIRE_GAS_NAMES.items()})
    parts = release.selectExpr(
        "country", "split_part(variable, '|', 3) AS _gas", "split_part(variable, '|', 4) AS sector", "year", "value")
    gas = f"coalesce(try_element_at({names}, _gas), _gas)"
    rows = parts.selectExpr(
        "'open_fire' AS source", f"{merged_country_sql()} AS country", f"{gas} AS gas", "sector", f"concat('Mt ', {gas}, '/yr') AS unit",
        "year", f"IF(_gas = 'NOx', value * {NO2_PER_NO!r}, value) AS value")
    return rows.groupBy([c for c in COLUMNS if c != "value"]).agg(F.sum("value").alias("value"))


def inventory_rows(release: DataFrame) -> DataFrame:
    return release.selectExpr("'inventory' AS source", "country", "gas", "sector",
                              "coalesce(unit, concat('Mt ', gas, '/yr')) AS unit", "year", "value")


def combined_history_release(spark: SparkSession, folder: str) -> DataFrame:
    """National inventory and open-fire emissions per country, gas, sector and year, in Mt/yr."""
    inv = inventory_rows(inv_plan.national_inventory_release(spark, folder))
    fire = fire_rows(fire_plan.fire_history_release(spark, folder))
    return inv.unionByName(fire).select(*COLUMNS)


# ---------------------------------------------------------------------------
# Both sources added up


def field_burning_sql(sector: str = "sector") -> str:
    return f"split_part({sector}, '_', 1) = '{FIELD_BURNING}'"


def fire_mt(inputs: fire_plan.FireInputs) -> DataFrame:
    """Fire emissions in Mt with merged countries and NOx as NO2 mass: ``country, gas, fire_type, year, value`` (not summed)."""
    return fire_plan.emissions_kt(inputs).selectExpr(
        f"{merged_country_sql()} AS country", "em AS gas", "sector AS fire_type", "year",
        f"value * {fire_plan.KT_TO_MT!r} * IF(em = 'NOx', {NO2_PER_NO!r}, 1D) AS value")


def _labelled(sums: DataFrame, place: str, sector: str | None = None) -> DataFrame:
    """Variable and unit of summed rows: ``<place>, variable, unit, year, value``."""
    name = f"coalesce(try_element_at({string_map_sql(presets.FIRE_GAS_NAMES)}, gas), gas)"
    parts = [f"'{presets.VARIABLE_PREFIX}'", name] + (["'|'", sector] if sector else [])
    return sums.selectExpr(place, f"concat({', '.join(parts)}) AS variable",
                           "concat('Mt ', IF(gas = 'NMVOC', 'VOC', gas), '/yr') AS unit", "year", "value")


def common_years(raw: DataFrame, inputs: fire_plan.FireInputs) -> list[int]:
    """Years with an inventory column and a fire file."""
    return sorted(set(selected_years(raw, KEY_COLUMNS)[1]) & set(inputs.catalog.years))


def world_history(raw: DataFrame, mapping: DataFrame, inputs: fire_plan.FireInputs,
                  gases: Sequence[str] = presets.GASES) -> tuple[DataFrame, list[int]]:
    """World emissions of all sectors and fires per gas, in Mt, and the years that both sources cover.

    Returns ``country, variable, unit, year, value``. A gas missing from one source adds 0 there.
    """
    years = common_years(raw, inputs)
    inventory = inv_plan.world_totals(raw.where(f"NOT {field_burning_sql()}"), mapping, years).select("gas", "year", "value")
    grid = raw.sparkSession.range(1).selectExpr(f"explode({string_array_sql(gases)}) AS gas").selectExpr(
        "gas", f"explode(CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>)) AS year", "0D AS value")
    parts = inventory.unionByName(fire_mt(inputs).select("gas", "year", "value")).unionByName(grid)
    wanted = F.col("year").isin(years) & F.col("gas").isin(list(gases))
    sums = parts.where(wanted).groupBy("gas", "year").agg(F.sum("value").alias("value"))
    return _labelled(sums, f"'{presets.WORLD}' AS country"), years


def regional_history(raw: DataFrame, mapping: DataFrame, inputs: fire_plan.FireInputs, regions: DataFrame) -> tuple[DataFrame, list[int]]:
    """Emissions per model region, gas and sector, in Mt, and all years of either source.

    ``regions`` holds ``country, region`` by merged country; a country without a region
    counts for World only. Returns ``region, variable, unit, year, value``.
    """
    inventory = (inv_plan.release(raw.where(f"NOT {field_burning_sql()}"), mapping, with_world=False)
                 .select("country", "gas", "sector", "year", "value"))
    fires = fire_mt(inputs).selectExpr("country", "gas", f"{fire_plan.fire_sector_sql()} AS sector", "year", "value")
    keys = ["gas", "sector", "year", "region"]
    sums = (inventory.unionByName(fires).join(regions.select("country", "region"), "country", "left")
            .groupingSets([keys, keys[:-1]], *keys).agg(F.sum("value").alias("value"), F.grouping("region").alias("_world"))
            .where("_world = 1 OR region IS NOT NULL").withColumn("region", F.expr(f"IF(_world = 1, '{presets.WORLD}', region)")))
    years = sorted({*selected_years(raw, KEY_COLUMNS)[1], *inputs.catalog.years})
    return _labelled(sums, "region", "sector"), years


def publish_history(long: DataFrame, years: Sequence[int], path: str) -> DataFrame:
    """Write a history wide by year to the new folder ``path``, and return it long as it was written."""
    dims = long.columns[:3]
    write_wide_csv(pivot_years(long, dims, years), path, dims)
    return scan_wide_csv(long.sparkSession, path, len(dims), prefix_len=0).where("value IS NOT NULL")


def world_history_for_climate_models(spark: SparkSession, folder: str) -> DataFrame:
    """One complete World series per gas, inventory and open fires together, written wide by year."""
    history, years = world_history(*inv_plan.load_inventory(spark, folder), fire_plan.FireInputs.read(spark, folder))
    return publish_history(history, years, f"{new_run_dir(spark, 'world-history')}/world")


def inventory_fire_nox_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory NOx next to fire NOx, as mass of NO and of NO2, per merged country and year.

    A side that does not have a country or year is NULL; a country without fires has 0.
    """
    raw, mapping = inv_plan.load_inventory(spark, folder)
    inventory = (inv_plan.country_totals(raw.where("em = 'NOx'"), mapping)
                 .selectExpr("country", "year", "value AS inventory_mt"))
    fires = (fire_mt(fire_plan.FireInputs.read(spark, folder)).where("gas = 'NOx'")
             .groupBy("country", "year").agg(F.sum("value").alias("fire_no2_mt")))
    return inventory.join(fires, ["country", "year"], "full").selectExpr(
        "country", "year", "inventory_mt", f"fire_no2_mt / {NO2_PER_NO!r} AS fire_no_mt", "fire_no2_mt")


def fire_inventory_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Field burning in the inventory next to the same burning in the fire files, per merged country, gas and year.

    ``inventory_mt`` counts all inventory rows for field burning, ``released_mt`` those that the
    national release includes. Countries, gases and years of both sources have a row, 0 where a side has nothing.
    """
    raw, mapping = inv_plan.load_inventory(spark, folder)
    inputs = fire_plan.FireInputs.read(spark, folder)
    keys, years = ["country", "gas", "year"], common_years(raw, inputs)
    cols, _ = selected_years(raw, KEY_COLUMNS)
    targets = sector_pairs(mapping).groupBy(F.col("sector_59").alias("sector")).agg(F.count(F.lit(1)).alias("_targets"))
    burnt = (raw.where(field_burning_sql()).join(targets, "sector", "left")
             .withColumn("country", F.expr(merged_country_sql())).withColumn("_times", F.expr("IF(units IS NULL, 0, coalesce(_targets, 0))"))
             .groupBy("country", F.col("em").alias("gas"))
             .agg(F.expr(year_array_sql(cols, years, "sum({c})")).alias("whole"), F.expr(year_array_sql(cols, years, "sum({c} * _times)")).alias("released"))
             .selectExpr("country", "gas", "arrays_zip(whole, released) AS sums"))
    inventory = explode_year_array(burnt, ["country", "gas"], years, "sums").selectExpr(
        *keys, f"value.whole * {inv_plan.KT_TO_MT} AS inventory_mt", f"value.released * {inv_plan.KT_TO_MT} AS released_mt", "0D AS fire_mt", "0 AS sides")
    fires = fire_mt(inputs).where(f"fire_type = '{FIELD_BURNING_TYPE}'").selectExpr(*keys, "0D AS inventory_mt", "0D AS released_mt", "value AS fire_mt", "0 AS sides")
    reported, masked = raw.selectExpr(f"{merged_country_sql()} AS country"), inputs.mask.selectExpr(f"{merged_country_sql('dataset')} AS country")
    grid = (reported.distinct().join(masked.distinct(), "country", "left_semi")
            .selectExpr("country", f"explode({string_array_sql(presets.GASES)}) AS gas")
            .selectExpr("country", "gas", f"explode(CAST(array({', '.join(map(str, years))}) AS ARRAY<INT>)) AS year",
                        "0D AS inventory_mt", "0D AS released_mt", "0D AS fire_mt", "1 AS sides"))
    sums = inventory.unionByName(fires).unionByName(grid).groupBy(*keys).agg(
        *[F.expr(f"coalesce(sum({c}), 0D) AS {c}") for c in ("inventory_mt", "released_mt", "fire_mt")], F.max("sides").alias("sides"))
    return sums.where("sides = 1").selectExpr(*keys, "inventory_mt", "released_mt", "fire_mt", "released_mt > 0 AND fire_mt > 0 AS double_counted")
