"""Restartable and incremental runs of the two releases.

* ``run_by_unit`` writes each unit of work (a gas, a fire year) as its own
  Parquet folder and then records it as finished with a small marker file.
  Readers only see units whose marker exists, so a stopped run never shows
  a partial unit, and a restarted run skips finished units.
* ``upsert_partitions`` replaces the partitions of a table that new input
  touches (Spark's dynamic partition overwrite) and leaves the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberstack.plans import fire as fire_plan
from emberstack.plans import inventory as inv_plan
from emberstack.runtime import list_names, new_run_dir, path_exists, write_marker
from emberstack.sources.tables import INVENTORY_RAW, SECTOR_MAPPING, read_table

DONE = "_done"
DATA = "data"


def finished_units(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Finished unit -> name of its committed data folder, from the marker names."""
    out = {}
    for name in list_names(spark, f"{out_dir}/{DONE}"):
        if "@" in name and not name.startswith("."):
            unit, attempt = name.rsplit("@", 1)
            out[unit] = attempt
    return out


def run_by_unit(spark: SparkSession, out_dir: str, units: Iterable[str],
                compute: Callable[[str], DataFrame], stop_after: int | None = None) -> list[str]:
    """Compute and commit each unfinished unit; return the units computed in this run.

    ``stop_after`` ends the run after that many newly finished units, as a
    stop would. Each unit is written to a fresh folder first; the marker
    ``<unit>@<folder>`` that makes it visible is created only after the
    data is complete, so an interrupted unit leaves nothing visible.
    """
    done = finished_units(spark, out_dir)
    computed = []
    for unit in units:
        if unit in done:
            continue
        if stop_after is not None and len(computed) >= stop_after:
            break
        attempt = uuid.uuid4().hex
        compute(unit).write.mode("errorifexists").parquet(f"{out_dir}/{DATA}/{attempt}")
        write_marker(spark, f"{out_dir}/{DONE}/{unit}@{attempt}")
        computed.append(unit)
    return computed


def read_finished(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed units of a run as one DataFrame."""
    done = finished_units(spark, out_dir)
    paths = [f"{out_dir}/{DATA}/{a}" for a in done.values() if path_exists(spark, f"{out_dir}/{DATA}/{a}")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


# ---------------------------------------------------------------------------
# National release gas by gas

RELEASE_SCHEMA = "gas string, country string, sector string, unit string, year int, value double"


def inventory_release_by_gas(spark: SparkSession, raw: DataFrame, mapping: DataFrame, out_dir: str,
                             stop_after: int | None = None) -> list[str]:
    """Run the national release one gas at a time into ``out_dir``; return gases computed now."""
    gases = sorted(r.em for r in raw.select("em").distinct().collect())

    def one(gas: str) -> DataFrame:
        return inv_plan.release(raw.where(F.col("em") == gas), mapping)

    return run_by_unit(spark, out_dir, gases, one, stop_after)


def inventory_gas_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The national release run gas by gas in a fresh run folder, read back whole."""
    raw, mapping = read_table(spark, folder, INVENTORY_RAW), read_table(spark, folder, SECTOR_MAPPING)
    out_dir = new_run_dir(spark, "inventory-by-gas")
    inventory_release_by_gas(spark, raw, mapping, out_dir)
    return read_finished(spark, out_dir, RELEASE_SCHEMA)


# ---------------------------------------------------------------------------
# Fire staging table year by year

KT_SCHEMA = "sector string, country string, em string, unit string, year int, value double"


def fire_kt_by_year(spark: SparkSession, inputs: fire_plan.FireInputs, out_dir: str,
                    stop_after: int | None = None) -> list[str]:
    """Run the kt staging job one file year at a time into ``out_dir``.

    The parts shared by all years (source -> country weights, emission
    factors) are computed once and written to the run folder, so each
    year's job reads them back instead of recomputing them.
    """
    catalog = fire_plan.checked_catalog(inputs.fire)
    shared = f"{out_dir}/_shared"
    if not path_exists(spark, f"{shared}/weights/_SUCCESS"):
        fire_plan.source_weights(inputs.fire, inputs.template, inputs.mask).write.mode("overwrite").parquet(
            f"{shared}/weights")
    if not path_exists(spark, f"{shared}/factors/_SUCCESS"):
        fire_plan.emission_factors(inputs.lines, inputs.species).write.mode("overwrite").parquet(
            f"{shared}/factors")
    weights = spark.read.parquet(f"{shared}/weights")
    factors = spark.read.parquet(f"{shared}/factors")
    by_year = {str(f.year): f for f in catalog.files}

    def one(year: str) -> DataFrame:
        entry = by_year[year]
        rows = inputs.fire.where(F.col("file_name") == entry.file_name)
        one_file = inputs.with_fire(rows, fire_plan.raster.FireCatalog([entry]))
        return fire_plan.emissions_kt_with(one_file, weights, factors)

    return run_by_unit(spark, out_dir, sorted(by_year), one, stop_after)


def fire_year_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The fire staging job run year by year in a fresh run folder, read back whole."""
    inputs = fire_plan.FireInputs.read(spark, folder)
    out_dir = new_run_dir(spark, "fire-by-year")
    fire_kt_by_year(spark, inputs, out_dir)
    return read_finished(spark, out_dir, KT_SCHEMA)


# ---------------------------------------------------------------------------
# Upserts


def upsert_partitions(new_rows: DataFrame, table_dir: str, partition_col: str) -> None:
    """Replace in ``table_dir`` exactly the partitions that ``new_rows`` holds."""
    (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table_dir))


def write_partitioned(df: DataFrame, table_dir: str, partition_col: str) -> None:
    df.write.mode("overwrite").partitionBy(partition_col).parquet(table_dir)


def read_partitioned(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_dir).select(*columns)


def upsert_gas_files(spark: SparkSession, table_dir: str, redelivered: DataFrame, mapping: DataFrame) -> DataFrame:
    """Merge re-delivered gas files into a release table partitioned by gas.

    Every gas present in ``redelivered`` is recomputed under the release
    rules (its countries, merged countries and World) and its partition is
    replaced; other gases stay as they were.
    """
    upsert_partitions(inv_plan.release(redelivered, mapping), table_dir, "gas")
    return read_partitioned(spark, table_dir, inv_plan.RELEASE_COLUMNS)


def upsert_fire_file(spark: SparkSession, table_dir: str, new_file: DataFrame,
                     inputs: fire_plan.FireInputs) -> DataFrame:
    """Replace the years of a kt staging table (partitioned by year) that ``new_file`` gives.

    A final file supersedes the provisional file of its year; other years stay.
    """
    upsert_partitions(fire_plan.emissions_kt(inputs.with_fire(new_file)), table_dir, "year")
    return read_partitioned(spark, table_dir, fire_plan.KT_COLUMNS)
