"""Named input tables stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVENTORY_RAW = "inventory_raw"
SECTOR_MAPPING = "sector_mapping"
FIRE_RASTER = "fire_raster"
GRID_TEMPLATE = "grid_template"
COUNTRY_MASK = "country_mask"
FACTOR_LINES = "factor_lines"
VOC_SPECIES = "voc_species"
DELIVERY_LINES = "delivery_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int = 1) -> DataFrame:
    """Table ``name`` as a stream of its files, whether it is one file or a folder of part files.

    A stream takes a folder or a pattern, not a file; the pattern matches only the table's own name.
    """
    path = table_path(folder, name)
    return (spark.readStream.schema(read_table(spark, folder, name).schema)
            .option("maxFilesPerTrigger", max_files).parquet(f"{path[:-1]}[{path[-1]}]"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
