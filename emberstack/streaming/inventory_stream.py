"""National release maintained from inventory rows arriving as a stream.

The stream is mapped to harmonized sectors (a stream-static join with the
sector sheet) and countries are merged. Each batch writes one sum per gas,
harmonized sector, country and year column over its own rows, so its work does
not depend on how much has arrived before. The sums are written by batch id: a
batch that runs again after a restart replaces its own, and every input row
counts exactly once. The release adds up the sums of all batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberstack import presets
from emberstack.functions.labels import invert_groups, relabel
from emberstack.operators.aggregate import no_world
from emberstack.plans.inventory import series_with_world
from emberstack.runtime import list_names, new_run_dir
from emberstack.sources.inventory import KEY_COLUMNS, explode_year_array, selected_years, year_array_sql
from emberstack.sources.lookups import sector_pairs
from emberstack.sources.tables import INVENTORY_RAW, SECTOR_MAPPING, read_table, stream_table
from emberstack.streaming.batches import gathered

SERIES = ["em", "sector", "country"]
SUMS = "em string, sector string, country string, _sums array<double>"


def mapped_rows(rows: DataFrame, mapping: DataFrame, merges: dict[str, Sequence[str]] = presets.COUNTRY_MERGES) -> DataFrame:
    """Streaming rows on harmonized sectors, with merged countries and still one column per year."""
    return (rows.where("units IS NOT NULL").withColumnRenamed("sector", "sector_59")
            .join(sector_pairs(mapping), "sector_59").drop("sector_59", "units")
            .withColumn("country", relabel(F.col("country"), invert_groups(merges))))


def batch_sums(batch: DataFrame) -> DataFrame:
    """Sums of one batch of ``mapped_rows``: ``em, sector, country, _sums`` (one kt sum per year column)."""
    cols, wanted = selected_years(batch, SERIES)
    return gathered(batch, *SERIES).groupBy(*SERIES).agg(F.expr(year_array_sql(cols, wanted, "sum({c})")).alias("_sums"))


def start_release_stream(rows: DataFrame, mapping: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; each micro-batch writes its sums to ``<out_dir>/batch=<batch id>``."""
    def write_sums(batch: DataFrame, batch_id: int) -> None:
        batch_sums(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = mapped_rows(rows, mapping).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_sums)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> str | None:
    """Path pattern of the sums of all finished batches.

    Batches run one after another, so only the last one can be unfinished.
    """
    names = [n for n in list_names(spark, out_dir) if n.startswith("batch=")]
    if names and "_SUCCESS" not in list_names(spark, f"{out_dir}/{names[-1]}"):
        names.pop()
    return f"{out_dir}/{{{','.join(names)}}}" if names else None


def release_from_snapshot(spark: SparkSession, path: str, years: Sequence[int],
                          units: dict[str, str] = presets.INVENTORY_UNITS) -> DataFrame:
    """Finish the release from a snapshot: add up the batches, add World, convert to Mt."""
    sums = spark.read.schema(SUMS).parquet(path)
    added = "array(" + ", ".join(f"sum(_sums[{i}])" for i in range(len(years))) + ")"
    series = series_with_world(sums.withColumn("country", no_world(F.col("country"))), added, units)
    return explode_year_array(series, ["gas", "country", "sector", "unit"], years, "values")


def inventory_stream_release(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the inventory table file by file into a fresh run folder and return the release."""
    static = read_table(spark, folder, INVENTORY_RAW)
    rows = stream_table(spark, folder, INVENTORY_RAW, max_files_per_trigger)
    run = new_run_dir(spark, "inventory-stream")
    query = start_release_stream(rows, read_table(spark, folder, SECTOR_MAPPING), f"{run}/out", f"{run}/checkpoint")
    query.awaitTermination()
    _, wanted = selected_years(static, KEY_COLUMNS)
    path = latest_snapshot(spark, f"{run}/out")
    return release_from_snapshot(spark, path, wanted)
