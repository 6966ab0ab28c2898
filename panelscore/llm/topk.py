"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored by bits: for every dimension and bit of the quantised values
there is one bitmap over the block's rows. A query's scores for all rows are then sums of
bitmaps: slices are shifted by the bits of the query's weight and added with carry-save
adders, which gives the approximate scores as slices too. Going from the most significant
slice down, the k-th largest approximate score is found by counting bits. Only rows that
could still beat it, given the largest possible quantisation error, are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.llm.blockscan import LARGEST, matrix, scan_blocks, usable_vectors

TOP = 5
#: Bits kept of each value in the slices; the rest is resolved exactly.
SLICES = 6


class BitSlicedIndex:
    """Slices of an integer matrix (rows x dimensions)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, slices: int = SLICES):
        self.ids, self.values = ids, values
        self.low = int(values.min())
        spread = int(values.max()) - self.low
        self.shift = max(0, spread.bit_length() - slices)
        self.bits = max(1, (spread >> self.shift).bit_length())
        coarse = (values - self.low) >> self.shift
        planes = [np.packbits((coarse >> j) & 1 == 1, axis=0).T for j in range(self.bits)]
        self.planes = np.ascontiguousarray(np.stack(planes, axis=1))  # dimension, bit, row bytes
        self.rows = np.packbits(np.ones(len(ids), dtype=bool))

    def _scores(self, query: np.ndarray) -> list[np.ndarray]:
        """The slices of sum |q| * v, lowest first; v is the coarse value, or its complement
        where q is negative."""
        planes = np.where((query < 0)[:, None, None], ~self.planes, self.planes)
        weight = np.abs(query)
        levels: dict[int, list[np.ndarray]] = {}
        for i in range(int(weight.max()).bit_length()):
            chosen = planes[(weight >> i) & 1 == 1]
            for j in range(self.bits):
                if len(chosen):
                    levels.setdefault(i + j, []).append(chosen[:, j])
        out, level = [], 0
        while any(k >= level for k in levels):
            stack = np.concatenate(levels.pop(level)) if level in levels else np.zeros((1, len(self.rows)), np.uint8)
            while len(stack) > 1:
                if len(stack) == 2:
                    a, b = stack[:1], stack[1:]
                    total, carry = a ^ b, a & b
                    rest = stack[:0]
                else:
                    third = len(stack) // 3
                    a, b, c, rest = np.split(stack, [third, 2 * third, 3 * third])
                    half = a ^ b
                    total, carry = half ^ c, (a & b) | (half & c)
                levels.setdefault(level + 1, []).append(carry)
                stack = np.concatenate([total, rest])
            out.append(stack[0])
            level += 1
        return out

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best ids and exact scores among rows with another id."""
        others = self.rows & np.packbits(self.ids != own)
        count = int(np.bitwise_count(others).sum())
        if count > k and query.any():
            slices = self._scores(query)
            sure, open_, least = np.zeros_like(others), others, 0
            for j in reversed(range(len(slices))):  # the k-th largest approximate score
                upper = open_ & slices[j]
                if int(np.bitwise_count(sure | upper).sum()) >= k:
                    open_, least = upper, least | 1 << j
                else:
                    sure, open_ = sure | upper, open_ & ~slices[j]
            error = int(np.abs(query).sum()) * ((1 << self.shift) - 1)
            least = max(0, least - -(-error >> self.shift))
            above, equal = np.zeros_like(others), others
            for j in reversed(range(len(slices))):  # all rows with at least that score
                if least >> j & 1:
                    equal = equal & slices[j]
                else:
                    above, equal = above | (equal & slices[j]), equal & ~slices[j]
            others = above | equal
        rows = np.flatnonzero(np.unpackbits(others, count=len(self.ids)))
        scores = self.values[rows] @ query
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, largest: int = LARGEST) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) where ``is_query`` holds, the ``k`` rows of
    the highest inner product of integer vectors, floor(256 x) of each component: ``query_id, rank,
    vec_id, score``, ties to the smaller ``vec_id``; all rows if there are fewer.

    Vectors that are null, empty or hold a null or non-finite component take no part. A row's own
    ``vec_id`` is no match for it. Of repeated rows of a query id the smallest vector asks;
    repeated candidates each count. Vectors are compared with those of the same length.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    usable = usable_vectors(vectors)
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    queries = (
        usable.where(is_query).select(F.col("vec_id").cast("long").alias("query_id"), whole.alias("vector"))
        .groupBy("query_id").agg(F.min("vector").alias("vector"))
    )

    def prepare(block: pa.Table) -> BitSlicedIndex:
        return BitSlicedIndex(block["vec_id"].to_numpy(), matrix(block["vector"], np.int64))

    def search(block: BitSlicedIndex, asked: pa.Table) -> Iterator[pa.RecordBatch]:
        questions = asked["query_id"].to_numpy()
        found = [block.search(int(q), v, k) for q, v in zip(questions, matrix(asked["vector"], np.int64), strict=True)]
        ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        owner = np.repeat(questions, [len(x) for x, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (owner, ids, scores)], ["query_id", "vec_id", "score"])

    found = scan_blocks(rows, queries, prepare, search, "query_id long, vec_id long, score long", largest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
