"""Keep the state-day keyword scores current while interest responses keep arriving.

Each micro-batch parses its responses, appends the usable interest responses as
compact rows to a store partitioned by collection day, and recomputes only the days it
touched, reading only those days' partitions: for each country and day the
latest usable response in the whole store decides the rows, so a retry or a late
backfill replaces an older response even when it arrives after it. Those days'
partitions of the output table are replaced in one commit; the stream checkpoint makes a restart
resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.plans import trends
from panelscore.session import fresh_output, materialize
from panelscore.sources.parts import Replacement, replace_parts
from panelscore.sources.tables import SCHEMAS, read_table


STORE_SCHEMA = (
    "response_id bigint, geo string, fetched_at timestamp, "
    "regions array<struct<geoCode: string, geoName: string, value: array<int>>>, window_start date"
)


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, store: str, table: str, names: list[str]
) -> None:
    """Apply one micro-batch to the job's state and output table."""
    usable = materialize(trends.geo_responses(batch).filter(F.size("regions") > 0))
    days = [r[0] for r in usable.select("window_start").distinct().collect()]  # days in this batch
    if not days:
        return
    # Appended per collection day; a replayed batch appends identical responses, which
    # the latest-response choice ignores.
    usable.write.mode("append").partitionBy("window_start").parquet(store)
    stored = spark.read.schema(STORE_SCHEMA).parquet(store).filter(F.col("window_start").isin(days))
    daily = trends.interest_from_geo_responses(stored, names)
    touched = usable.select(F.col("window_start").alias("obs_date"))
    replace_parts(spark, table, Replacement("days", daily, "obs_date", touched))


def run_interest_stream(
    spark: SparkSession,
    source: str,
    names: list[str],
    work: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all responses under ``source``, update the table under ``work`` and return it."""
    reader = spark.readStream.schema(SCHEMAS["trend_responses"])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(source)
    store, table = f"{work}/store", f"{work}/table"
    query = (
        responses.writeStream.foreachBatch(lambda df, bid: process_batch(spark, df, bid, store, table, names))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return trends.read_interest_table(spark, table, names)


def search_interest_stream(spark: SparkSession, source_dir: str, work: str | None = None) -> DataFrame:
    """Stream the source folder's ``trend_responses`` into a fresh state-day table."""
    work = work or fresh_output(spark, "search_interest_stream")
    names = trends.score_column_names(read_table(spark, source_dir, "search_terms"))
    src = source_dir.rstrip("/")
    return run_interest_stream(spark, f"{src}/trend_responses*.parquet", names, work, base_path=src)
