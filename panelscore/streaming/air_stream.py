"""Keep the state-day air table current while fetched pages keep arriving.

The job's store holds two tables:

- ``index``: the latest page of every region as compact daily records, with its fetch time
  and state code, split into hash buckets of the region id. A batch rewrites only the
  buckets its regions fall in.
- ``daily``: the output, partitioned by state code. A batch recomputes the states it touched,
  including a state that a refetched region moved away from.

Error pages contribute nothing. A batch replaces its partitions of both tables in one commit:
if it is stopped at any point before, its replay finds both as the last complete batch left
them, and a replay after it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.plans import air
from panelscore.session import fresh_output, materialize
from panelscore.sources.parts import Replacement, read_parts, replace_parts
from panelscore.sources.tables import SCHEMAS

OUTPUT_COLUMNS = ["geo_code", "obs_date", "air_value_avg", "n_readings", "n_regions"]
INDEX_BUCKETS = 64
INDEX_SCHEMA = (
    "region_id string, page_id bigint, fetched_at timestamp, "
    "recs array<struct<record: int, obs_date: date, reading: int>>, geo_code string, bucket int"
)


def _bucket(col: str = "region_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(INDEX_BUCKETS)).cast("int")


def _latest(rows: DataFrame) -> DataFrame:
    """Latest (fetched_at, page_id) row per region; regions without an id form one."""
    return rows.groupBy("region_id").agg(
        F.max_by(F.struct("page_id", "fetched_at", "recs", "geo_code", "bucket"), F.struct("fetched_at", "page_id")).alias("p")
    ).select("region_id", "p.page_id", "p.fetched_at", "p.recs", "p.geo_code", "p.bucket")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> None:
    """Apply one micro-batch to the job's output table and state."""
    fields = ["region_id", "page_id", "fetched_at", "recs", "geo_code", "bucket"]
    new = materialize(air.latest_region_pages(batch).withColumn("bucket", _bucket()).select(*fields))
    buckets = [r.bucket for r in new.select("bucket").distinct().collect()]
    if not buckets:
        return
    old = read_parts(spark, store, "index", INDEX_SCHEMA).select(*fields)
    mine = read_parts(spark, store, "index", INDEX_SCHEMA, buckets).select(*fields)
    changed = materialize(_latest(mine.unionByName(new)))
    moved = mine.join(new.select(F.col("region_id").alias("_r")), F.col("region_id").eqNullSafe(F.col("_r")), "left_semi")
    touched = new.select("geo_code").union(moved.select("geo_code")).where("geo_code is not null").distinct()
    current = old.where(~F.col("bucket").isin(buckets)).unionByName(changed).join(touched, "geo_code", "left_semi")
    daily = air.state_daily(air.densify_readings(current.drop("bucket"), *air.CALENDAR).drop("page_id", "fetched_at"))
    replace_parts(
        spark, store, Replacement("index", changed, "bucket"), Replacement("daily", daily, "geo_code", touched)
    )


def run_air_stream(
    spark: SparkSession,
    source: str,
    work: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all pages available under ``source`` (a folder or glob of parquet files),
    update the table under ``work`` and return it read back."""
    reader = spark.readStream.schema(SCHEMAS["air_pages"])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = reader.parquet(source).filter(F.col("kind") == "region")
    query = (
        pages.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, f"{work}/tables"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_air_table(spark, f"{work}/tables")


def read_air_table(spark: SparkSession, store: str) -> DataFrame:
    """Read the state-day air table written by the stream."""
    schema = "air_value_avg double, n_readings bigint, n_regions bigint, obs_date date, geo_code string"
    return read_parts(spark, store, "daily", schema).select(*OUTPUT_COLUMNS)


def air_quality_daily_stream(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Stream the source folder's ``air_pages`` table into a fresh state-day table."""
    work = work or fresh_output(spark, "air_quality_daily_stream")
    src = source_dir.rstrip("/")
    return run_air_stream(spark, f"{src}/air_pages*.parquet", work, base_path=src)
