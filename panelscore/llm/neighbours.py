"""Approximate nearest neighbours by inner product, over randomly rotated one-bit codes.

A block's vectors are centred, rotated at random and reduced to the signs along at least
``SPREAD`` times as many directions as they have dimensions. With two scalars per vector (its length, and how well its code points along it), counting common
bits of a code and of a query's few bit planes gives an unbiased estimate of the inner product
and a bound of its error. The best estimates are computed exactly and set a threshold; every
vector whose upper bound reaches it is then ranked by its exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.llm.blockscan import LARGEST, matrix, scan_blocks, usable_vectors

TOP = 20
#: Width of the error bound in standard deviations: a near vector is missed when its
#: estimate is off by more.
BOUND = 2.0
#: Directions, and so bits, per dimension.
SPREAD = 2
#: Bits of each rotated query component.
PLANES = 6


@lru_cache(maxsize=4)
def _rotation(width: int) -> np.ndarray:
    """Orthonormal directions (width x bits), the same on every machine; bits fill whole words."""
    bits = -(-SPREAD * width // 64) * 64
    turn, _ = np.linalg.qr(np.random.default_rng(width).normal(size=(bits, bits)))
    return np.ascontiguousarray(turn[:width])


class OneBitCodes:
    """The signs along random directions and two scalars for each of a block's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.turn = _rotation(vectors.shape[1])
        self.bits = self.turn.shape[1]
        self.centre = vectors.mean(axis=0)
        turned = (vectors - self.centre) @ self.turn
        length = np.sqrt((turned * turned).sum(axis=1))
        reach = np.abs(turned).sum(axis=1) / np.sqrt(self.bits)  # length x cosine between vector and code
        safe = np.where(reach > 0, reach, 1.0)
        self.scale = np.where(reach > 0, length * length / safe, 0.0) / np.sqrt(self.bits)
        self.error = length * np.sqrt(np.maximum(0.0, (length / safe) ** 2 - 1) / (self.bits - 1))
        self.codes = np.ascontiguousarray(np.packbits(turned > 0, axis=1).view(np.uint64).T)
        self.ones = np.bitwise_count(self.codes).sum(axis=0, dtype=np.int64)

    def estimates(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with ``query`` and the bounds of their errors."""
        turned = query @ self.turn
        low, step = turned.min(), max(np.ptp(turned) / ((1 << PLANES) - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        common = np.zeros(len(self.ids), dtype=np.int64)
        for j in range(PLANES):
            plane = np.packbits((levels >> j) & 1 == 1).view(np.uint64)
            for word, own in zip(self.codes, plane, strict=True):
                common += np.bitwise_count(word & own).astype(np.int64) << j
        signed = 2 * (low * self.ones + step * common) - (low * self.bits + step * levels.sum())
        spread = np.sqrt(query @ query)
        return self.scale * signed + self.centre @ query, BOUND * (self.error * spread + self.scale * step * np.sqrt(self.bits / 12))

    def exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] * query).sum(axis=1)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact inner products of the ``k`` nearest found among rows with another id."""
        others = self.ids != own
        rows = np.flatnonzero(others)
        if len(rows) > k:
            guess, error = self.estimates(query)
            guess[~others] = -np.inf
            some = min(8 * k, len(rows))
            likely = np.argpartition(guess, -some)[-some:]
            near = guess + error >= np.partition(self.exact(likely, query), -k)[-k]  # k rows score as much
            near[likely] = True
            rows = np.flatnonzero(near & others)
        score = self.exact(rows, query)
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[best]], score[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = TOP, largest: int = LARGEST
) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) where ``is_query`` holds, the ``k`` nearest
    found among the other rows: ``query_id, rank, vec_id, score``, by largest inner product, ties to
    the smaller ``vec_id``; all rows if there are fewer.

    Scores are exact; a near row is missed only if its estimate is off by more than the error
    bound. Vectors that are null, empty or zero or hold a null or non-finite component take no
    part. A row's own ``vec_id`` is no match for it. Of repeated rows of a query id the
    smallest vector asks; repeated candidates each count.
    """
    whole = F.transform("embedding", lambda x: x.cast("double"))
    usable = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    queries = (
        usable.where(is_query).select(F.col("vec_id").cast("long").alias("query_id"), whole.alias("vector"))
        .groupBy("query_id").agg(F.min("vector").alias("vector"))
    )

    def prepare(block: pa.Table) -> OneBitCodes:
        return OneBitCodes(block["vec_id"].to_numpy(), matrix(block["vector"], np.float64))

    def search(block: OneBitCodes, asked: pa.Table) -> Iterator[pa.RecordBatch]:
        questions = asked["query_id"].to_numpy()
        found = [block.search(q, v, k) for q, v in zip(questions, matrix(asked["vector"], np.float64), strict=True)]
        ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        owner = np.repeat(questions, [len(x) for x, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (owner, ids, scores)], ["query_id", "vec_id", "score"])

    found = scan_blocks(rows, queries, prepare, search, "query_id long, vec_id long, score double", largest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector of ``embeddings``."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
