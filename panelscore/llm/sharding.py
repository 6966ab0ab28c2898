"""Shards of nearly equal bytes, by Karmarkar-Karp differencing.

Documents with equal texts stay together, so groups are indivisible. A partial partition
holds one sum per shard. Differencing repeatedly takes the two partial partitions with the
largest spread and adds them in opposite order, largest to smallest, until one is left. Each
task does this for its own groups, batch by batch, with its sums so far as one more partial
partition; only the resulting sums, one row per task and shard, go to the driver, which combines
them in the same way.

A group larger than an even share can't be balanced: such groups, fewer than there are
shards, get a shard of their own first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.llm.tables import buckets, stored

SHARDS = 24


def differencing(partitions: Sequence[Sequence[int]], shards: int) -> list[list[int]]:
    """Combine partial partitions, each a sequence of at most ``shards`` sums. Returns for
    each of them the shard that every one of its sums goes to."""
    heap = []
    for k, sums in enumerate(partitions):
        bins = sorted(((s, ((k, i), None)) for i, s in enumerate(sums)), key=lambda x: -x[0])
        bins += [(0, None)] * (shards - len(bins))
        heap.append((bins[-1][0] - bins[0][0], k, bins))
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        bins = sorted(
            ((x + y, (p, q) if p and q else p or q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)),
            key=lambda x: -x[0],
        )
        heapq.heappush(heap, (bins[-1][0] - bins[0][0], count, bins))
        count += 1
    places = [[0] * len(sums) for sums in partitions]
    for shard, (_, members) in enumerate(heap[0][2] if heap else []):
        stack = [members] if members else []
        while stack:
            left, right = stack.pop()
            if right is None:
                places[left[0]][left[1]] = shard
            else:
                stack += [left, right]
    return places


def _spread(groups: DataFrame, shards: int) -> DataFrame:
    """``key, part, bin, bytes``: each task's own differencing of its groups."""

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [0] * shards
        for pdf in batches:
            sizes = pdf["bytes"].tolist()
            old, *new = differencing([sums, *((x,) for x in sizes)], shards)
            bins = [old.index(place) for (place,) in new]  # the former sums keep their places
            for place, size in zip(bins, sizes, strict=True):
                sums[place] += size
            yield pdf.assign(bin=bins)

    return groups.mapInPandas(combine, "key binary, bytes long, bin int").withColumn("part", F.spark_partition_id())


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` per row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus 8; ``slot`` numbers a shard's rows from 0 without
    gaps. A null text counts as an empty one. Repeated rows each get a slot; ``doc_id`` may
    be null. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            "doc_id", (F.length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("key"),
        ),
        "sizes",
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "groups")
    alone: list[tuple[bytearray, int]] = []
    rest, total = groups, groups.agg(F.sum("bytes")).first()[0] or 0
    while len(alone) < shards - 1:
        # Fewer than ``shards`` groups can each exceed an even share.
        large = rest.where(F.col("bytes") * (shards - len(alone)) > total).select("key", "bytes").collect()
        large = large[: shards - 1 - len(alone)]
        if not large:
            break
        alone += [(r.key, len(alone) + i) for i, r in enumerate(large)]
        total -= sum(r.bytes for r in large)
        rest = groups.where(~F.col("key").isin([k for k, _ in alone]))
    open_shards = shards - len(alone)
    parts = stored(_spread(rest, open_shards), "parts")
    sums: dict[int, list[int]] = {}
    for r in parts.groupBy("part", "bin").agg(F.sum("bytes").alias("bytes")).collect():
        sums.setdefault(r.part, [0] * open_shards)[r.bin] = r.bytes
    order = sorted(sums)
    spark = docs.sparkSession
    places = spark.createDataFrame(
        [
            (part, i, len(alone) + shard)
            for part, bins in zip(order, differencing([sums[p] for p in order], open_shards), strict=True)
            for i, shard in enumerate(bins)
        ],
        "part int, bin int, shard int",
    )
    lone = spark.createDataFrame([(bytearray(k), s) for k, s in alone], "key binary, shard int")
    chosen = parts.join(places, ["part", "bin"]).select("key", "shard").union(lone)
    placed = stored(
        # Rows are numbered in runs dealt by id, so those of a very common text spread.
        rows.join(chosen, "key").select("doc_id", "size", "text_crc32", "shard").withColumn(
            "run", F.pmod(F.xxhash64("doc_id"), F.lit(buckets(docs.sparkSession)))
        ),
        "placed",
    )
    counts = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("at", within).join(starts, ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards of nearly equal bytes; equal texts share a shard. The
    law is ``bytes``: the placement depends on all sizes, so there is no stable place under
    another number of shards (``grown_shard`` is null)."""
    return balanced_shards(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
