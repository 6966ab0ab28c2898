"""Air readings in the form a single-machine crawler keeps them: parallel one-line vectors.

The crawler's three files hold the regions' states, and each region's dates and readings one
after the other. The i-th state belongs to the i-th block of dates and readings. Regions may be
spread over any number of such triples of files, which is what makes the form split: a
triple holds a bounded number of regions and is read by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.columns import round_even, valid_reading
from panelscore.plans import air
from panelscore.session import fresh_output, materialize
from panelscore.sources.files import read_line_vectors, write_line_vectors
from panelscore.sources.tables import read_table

VECTORS = ("states", "dates", "readings")
REGIONS = 1000
DATE_FORMAT = "MM/dd/yyyy"
BLOCK = (air.CALENDAR[1] - air.CALENDAR[0]).days + 1


def region_vectors(latest: DataFrame, regions: int = REGIONS) -> DataFrame:
    """The three vectors of every ``part`` of about ``regions`` regions, from the regions' latest pages.
    Within a part, regions stand in the order of their ids. Missing readings are '0'."""
    known = latest.where("geo_code is not null")
    parts = max(1, math.ceil(known.count() / regions))
    days = air.calendar_records(*air.CALENDAR)
    rows = known.select(
        F.pmod(F.xxhash64("region_id"), F.lit(parts)).cast("int").alias("part"),
        F.struct(
            "region_id",
            F.col("geo_code").alias("state"),
            F.transform(days, lambda d: F.date_format(d["obs_date"], DATE_FORMAT)).alias("dates"),
            F.transform(days, lambda d: F.coalesce(d["hit"]["reading"].cast("string"), F.lit("0"))).alias("readings"),
        ).alias("region"),
    )
    grouped = rows.groupBy("part").agg(F.sort_array(F.collect_list("region")).alias("r"))
    return grouped.select(
        "part", F.col("r.state").alias("states"), F.flatten("r.dates").alias("dates"), F.flatten("r.readings").alias("readings")
    )


def write_triples(vectors: DataFrame, path: str) -> None:
    """Write each part's vectors as three one-line files."""
    for name in VECTORS:
        write_line_vectors(vectors.select("part", F.col(name).alias("items")), f"{path}/{name}")


def read_triples(spark: SparkSession, path: str, block: int = BLOCK) -> DataFrame:
    """One row per date position of every triple under ``path``: ``geo_code``, ``obs_date``, ``reading_text``. The
    i-th state, from 0, has the dates and readings from ``block * i`` on. The read fails if a
    file of a triple is missing or doesn't hold exactly ``block`` values per state."""
    states, dates, readings = (
        read_line_vectors(spark, f"{path}/{name}").select("part", F.col("items").alias(name)) for name in VECTORS
    )
    whole = (F.size("dates") == block * F.size("states")) & (F.size("readings") == block * F.size("states"))
    fault = F.concat(F.lit("vectors of unequal length, or a missing file, in part "), "part")
    triples = states.join(dates, "part", "full_outer").join(readings, "part", "full_outer")
    checked = triples.where(F.when(F.coalesce(whole, F.lit(False)), F.lit(True)).otherwise(F.raise_error(fault).cast("boolean")))
    return (
        checked.select("dates", "readings", F.posexplode("states").alias("i", "geo_code"))
        .select("geo_code", F.inline(F.arrays_zip(
            F.slice("dates", F.col("i") * block + 1, block).alias("d"), F.slice("readings", F.col("i") * block + 1, block).alias("r")
        )).alias("d", "r"))
        .select("geo_code", F.to_date("d", DATE_FORMAT).alias("obs_date"), F.col("r").alias("reading_text"))
    )


def state_means(rows: DataFrame) -> DataFrame:
    """Mean reading per state and day, half-even to one decimal; 0.0 without a valid reading."""
    return rows.groupBy("geo_code", "obs_date").agg(
        F.coalesce(round_even(F.avg(valid_reading("reading_text")), 1), F.lit(0.0)).alias("air_value_avg")
    )


def air_vectors_daily(spark: SparkSession, source_dir: str, out: str | None = None, regions: int = REGIONS) -> DataFrame:
    """Whole job: write the crawler's vector files, read them back by position, and write the mean
    reading of each state and day."""
    out = out or fresh_output(spark, "air_vectors_daily")
    latest = air.latest_region_pages(read_table(spark, source_dir, "air_pages").where("kind = 'region'"))
    write_triples(materialize(region_vectors(materialize(latest), regions)), f"{out}/vectors")
    daily = state_means(read_triples(spark, f"{out}/vectors"))
    daily.write.mode("errorifexists").parquet(f"{out}/daily")
    return spark.read.schema(daily.schema).parquet(f"{out}/daily")
