"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.session import fresh_output


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back, so that
    later steps neither compute it again nor depend on the executors that made it."""
    spark = df.sparkSession
    path = fresh_output(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def buckets(spark: SparkSession) -> int:
    """How many parts a keyed exchange should have, as the session sizes them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Bytes of text that one part of an exchange should hold at most.
PART_BYTES = 128 << 20


def text_buckets(docs: DataFrame) -> int:
    """How many parts an exchange of all texts should have: as the session sizes them, and more
    where a part would exceed ``PART_BYTES``."""
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    return max(buckets(docs.sparkSession), -(-size // PART_BYTES))


def portions(batches: Iterable[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The batches in smaller parts, which bounds what a task derives from them at a time."""
    for pdf in batches:
        for at in range(0, len(pdf), rows):
            yield pdf.iloc[at : at + rows]


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``(node, component)``.

    ``links`` has the columns ``a`` and ``b`` (long). Each pass points every node's larger
    neighbours, then its smaller ones, at the smallest node next to it (alternating large
    and small stars); the number of passes grows with the logarithm of the longest chain,
    and a hub only ever adds one row per neighbour.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = stored(
            small.where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest.select("u", F.col("m").alias("v")))
            .distinct(),
            "links",
        )
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
