"""Country dry matter maintained while fire file rows arrive as a stream.

Each batch multiplies the monthly totals and fire-type shares that arrived together
and adds up the months, so it works on its own rows only, however much has arrived
before. A share whose total is in another batch is kept as it is, and so are all
totals. The parts are written by batch id, so that a batch which runs again after a
restart replaces its own part.

The result pairs the shares that were left over, adds up all parts and applies the
country weights. When all rows are in, it equals the batch job, whatever the order
and the batches were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberstack import presets
from emberstack.plans import fire as fire_plan
from emberstack.runtime import new_run_dir, path_exists, sql_str
from emberstack.sources import raster
from emberstack.sources.tables import COUNTRY_MASK, FIRE_RASTER, GRID_TEMPLATE, read_table, stream_table
from emberstack.streaming.batches import gathered

COLUMNS = ["country", "fire_type", "year", "dm_kg"]
GRID_ROW = ["file_name", "row_idx"]
PART = ("file_name string, row_idx int, lat double, lon array<double>, totals array<struct<month: int, v: array<double>>>,"
        " annual array<struct<fire_type: string, dm: array<double>>>, waiting array<struct<month: int, fire_type: string, v: array<double>>>")

# Dry matter of every share in ``shares`` whose month is in ``totals``; missing cells count 0.
_PRODUCTS = ("flatten(transform(shares, s -> transform(filter(totals, t -> t.month = s.month), t -> named_struct('fire_type', s.fire_type,"
             " 'dm', zip_with(t.v, s.v, (x, y) -> coalesce(nanvl(x * y, 0D), 0D))))))")
_ANNUAL = ("transform(array_distinct(products.fire_type), f -> named_struct('fire_type', f, 'dm', aggregate(filter(products, p -> p.fire_type = f),"
           " CAST(array() AS ARRAY<DOUBLE>), (acc, p) -> zip_with(acc, p.dm, (x, y) -> coalesce(x, 0D) + coalesce(y, 0D)))))")


def with_annual(rows: DataFrame) -> DataFrame:
    """``rows`` with ``annual``: dry matter by fire type of the ``totals`` and ``shares`` of a grid row, summed over their months."""
    return rows.selectExpr("*", f"{_PRODUCTS} AS products").selectExpr("*", f"{_ANNUAL} AS annual").drop("products")


def batch_part(batch: DataFrame) -> DataFrame:
    """What one batch of fire rows adds, one row per file and grid row (see ``PART``)."""
    total, share = sql_str(presets.TOTAL_PATTERN), sql_str(presets.SHARE_PATTERN)
    kinds = (f"CASE WHEN dataset IN ('{presets.DATASET_LAT}', '{presets.DATASET_LON}') THEN dataset"
             f" WHEN regexp_extract(dataset, {total}, 2) = '{presets.DRY_MATTER}' THEN 'total'"
             f" WHEN regexp_extract(dataset, {share}, 2) = '{presets.DRY_MATTER}' THEN 'share' END")
    rows = batch.selectExpr(*GRID_ROW, "dataset", "values", f"{kinds} AS kind").selectExpr(
        *GRID_ROW, "kind", "IF(kind IN ('total', 'share'), CAST(split_part(dataset, '/', 2) AS INT), NULL) AS month",
        f"regexp_extract(dataset, {share}, 3) AS fire_type", "IF(kind IS NULL, NULL, values) AS v")
    grouped = gathered(rows, *GRID_ROW).selectExpr(*GRID_ROW, "kind", "month", "fire_type", "CAST(v AS ARRAY<DOUBLE>) AS v").groupBy(*GRID_ROW).agg(
        F.expr(f"first(IF(kind = '{presets.DATASET_LAT}', v[0], NULL), true) AS lat"),
        F.expr(f"first(IF(kind = '{presets.DATASET_LON}', v, NULL), true) AS lon"),
        F.expr("collect_list(IF(kind = 'total', named_struct('month', month, 'v', v), NULL)) AS totals"),
        F.expr("collect_list(IF(kind = 'share', named_struct('month', month, 'fire_type', fire_type, 'v', v), NULL)) AS shares"))
    return with_annual(grouped).selectExpr(
        *GRID_ROW, "lat", "lon", "totals", "annual", "filter(shares, s -> NOT exists(totals, t -> t.month = s.month)) AS waiting")


def start_fire_stream(rows: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the parts under ``out_dir`` up to date with the streaming fire ``rows``."""
    def write_part(batch: DataFrame, batch_id: int) -> None:
        batch_part(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_part)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def source_cells(parts: DataFrame) -> DataFrame:
    """Dry matter by source cell of all parts: ``year, fire_type, row_idx, col_idx, dm``. A cell may have several rows."""
    late = parts.groupBy(*GRID_ROW).agg(F.expr("flatten(collect_list(waiting)) AS shares"), F.expr("flatten(collect_list(totals)) AS totals"))
    late = with_annual(late.where("size(shares) > 0")).select(*GRID_ROW, "annual")
    rows = parts.select(*GRID_ROW, "annual").unionByName(late).selectExpr(f"{raster.YEAR_SQL} AS year", "row_idx", "inline(annual) AS (fire_type, values)")
    return raster.explode_values(rows, "dm", keys=["year", "fire_type", "row_idx"])


def read_result(spark: SparkSession, out_dir: str, template: DataFrame, mask: DataFrame) -> DataFrame:
    """Country dry matter of all rows that have arrived: ``country, fire_type, year, dm_kg``, 0 where nothing burned."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], "country string, fire_type string, year int, dm_kg double")
    parts = spark.read.schema(PART).parquet(f"{out_dir}/batch=*")
    catalog = raster.fire_catalog(parts.selectExpr("file_name", "'' AS dataset")).require_unique_years()
    axes = parts.where("lat IS NOT NULL").selectExpr(f"'{presets.DATASET_LAT}' AS dataset", "row_idx", "array(lat) AS values").unionByName(
        parts.where("lon IS NOT NULL").selectExpr(f"'{presets.DATASET_LON}' AS dataset", "row_idx", "lon AS values"))
    return fire_plan.completed_country_totals(source_cells(parts), fire_plan.source_weights(axes, template, mask),
                                              fire_plan.country_domain(mask, catalog), ["country", "fire_type", "year"]).select(*COLUMNS)


def fire_raster_stream_annual(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the fire table into a fresh run folder and return the maintained country dry matter."""
    run = new_run_dir(spark, "fire-stream")
    start_fire_stream(stream_table(spark, folder, FIRE_RASTER, max_files_per_trigger), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_result(spark, f"{run}/out", read_table(spark, folder, GRID_TEMPLATE), read_table(spark, folder, COUNTRY_MASK))
