"""Release jobs that write their outputs: wide CSV tables, staging table and audit reports.

The national jobs write the wide national release (``gas, country, sector,
unit`` then one column per year), the rows that the release cannot place, the
sectors without a mapping with the mapping rows without data, and the (gas,
unit) pairs that differ from the wanted units. They start from the stacked
inventory table, from one CSV file per gas, or from a delivery as it arrives.

The fire jobs write the kt staging table, read it back and write the wide fire
release (``country, unit, variable, model, scenario`` then one column per year).
They start from the stacked fire table or from a folder of yearly fire files.

Output folders must be new: no job replaces existing files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from emberstack import presets
from emberstack.plans import fire as fire_plan
from emberstack.plans import inventory as inv_plan
from emberstack.runtime import new_run_dir
from emberstack.sources import delivery, raster
from emberstack.sources.inventory import read_release, scan_wide_csv
from emberstack.sources.sinks import pivot_years, spread_series, write_wide_csv
from emberstack.sources.tables import DELIVERY_LINES, read_table

NATIONAL_DIMS = ["gas", "country", "sector", "unit"]
STAGING_DIMS = ["sector", "country", "em", "unit"]
FIRE_DIMS = ["country", "unit", "variable", "model", "scenario"]


@dataclass
class NationalOutputs:
    """Folders written by a national job."""

    release: str
    quarantine: str
    unmapped: str
    units: str


def write_national_outputs(raw: DataFrame, mapping: DataFrame, out_dir: str) -> NationalOutputs:
    """Write the national release of the wide inventory rows ``raw`` and all reports under ``out_dir``."""
    out = NationalOutputs(f"{out_dir}/national_release", f"{out_dir}/quarantine", f"{out_dir}/unmapped_sectors",
                          f"{out_dir}/unit_report")
    series, years = inv_plan.release_series(raw, mapping)
    write_wide_csv(spread_series(series, NATIONAL_DIMS, years), out.release, NATIONAL_DIMS)
    inv_plan.bad_rows(raw, mapping).write.parquet(out.quarantine)
    for report, path in ((inv_plan.mapping_audit(raw, mapping), out.unmapped), (inv_plan.unit_audit(raw, mapping), out.units)):
        report.write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(path)
    return out


def publish_national_release(spark: SparkSession, folder: str, out_dir: str) -> NationalOutputs:
    """The national release over the tables in ``folder``."""
    return write_national_outputs(*inv_plan.load_inventory(spark, folder), out_dir)


def publish_national_release_from_csv(spark: SparkSession, inventory_folder: str, gases, release: str,
                                      mapping_path: str, out_dir: str) -> NationalOutputs:
    """The national release from one CSV file per gas, each read with its own header."""
    return write_national_outputs(read_release(spark, inventory_folder, gases, release), spark.read.parquet(mapping_path), out_dir)


def publish_delivery(lines: DataFrame, out_dir: str) -> NationalOutputs:
    """The national release from the ``lines`` of a delivery: inventory files of every gas and the sector sheet.

    The lines are taken apart once and kept under ``out_dir``; the release and all reports read that table.
    """
    files = delivery.delivered_files(lines)
    raw = delivery.inventory_rows(lines, delivery.inventory_files(files))
    raw.write.parquet(f"{out_dir}/rows")
    staged = lines.sparkSession.read.schema(raw.schema).parquet(f"{out_dir}/rows")
    return write_national_outputs(staged, delivery.sheet_rows(lines, files), out_dir)


def national_release_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a new delivery with all reports, and return its release as it was written."""
    out = publish_delivery(read_table(spark, folder, DELIVERY_LINES), new_run_dir(spark, "national-release"))
    return scan_wide_csv(spark, out.release, len(NATIONAL_DIMS), prefix_len=0).select(*inv_plan.RELEASE_COLUMNS)


@dataclass
class FireOutputs:
    """Folders written by a fire job."""

    staging: str
    release: str


def write_fire_outputs(inputs: fire_plan.FireInputs, out_dir: str, voc_basis: str = presets.VOC_BASIS_VOC) -> FireOutputs:
    """Write the kt staging table of ``inputs``, read it back and write the wide fire release."""
    years = inputs.catalog.years
    out = FireOutputs(f"{out_dir}/staging_kt", f"{out_dir}/fire_release")
    write_wide_csv(pivot_years(fire_plan.emissions_kt(inputs, voc_basis), STAGING_DIMS, years), out.staging, STAGING_DIMS)
    staged = scan_wide_csv(inputs.fire.sparkSession, out.staging, len(STAGING_DIMS), prefix_len=0)
    release = fire_plan.release_from_kt(staged, inputs.catalog)
    write_wide_csv(pivot_years(release, FIRE_DIMS, years), out.release, FIRE_DIMS)
    return out


def publish_fire_release(spark: SparkSession, folder: str, out_dir: str,
                         voc_basis: str = presets.VOC_BASIS_VOC) -> FireOutputs:
    """The fire release over the tables in ``folder``."""
    return write_fire_outputs(fire_plan.FireInputs.read(spark, folder), out_dir, voc_basis)


def fire_release_from_files(inputs: fire_plan.FireInputs, fire_folder: str) -> DataFrame:
    """Publish the fire release from the yearly files in ``fire_folder``, and return it as it was written.

    Grid template, country mask and factors come from ``inputs``.
    """
    spark = inputs.mask.sparkSession
    own = inputs.with_fire(raster.scan_fire_files(spark, fire_folder))
    out = write_fire_outputs(own, new_run_dir(spark, "fire-release"))
    return scan_wide_csv(spark, out.release, len(FIRE_DIMS), prefix_len=0).select(*fire_plan.RELEASE_COLUMNS)
