"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are exact integer inner products, computed by fast float32 matrix products in a residue
number system: the integer matrices are reduced modulo several small primes, multiplied
once per prime (every sum stays below 2^24, so float32 is exact), and the signed scores are
put together from their remainders by Chinese remaindering.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.blockscan import LARGEST, matrix, scan_blocks, usable_vectors

POSITIVES, NEGATIVES = 5, 3
#: A negative's score, in per cent of the positive's.
WINDOW = (50, 95)
#: Primes below 256: remainders within +-125 keep sums of 1,024 products below 2^24.
PRIMES = [p for p in range(251, 100, -1) if all(p % q for q in range(2, 16))]
INNER = 1024
ANCHORS = 128


def _remainder(x: np.ndarray, p: int) -> np.ndarray:
    """The remainder next to zero, for whole numbers in float32."""
    return x - np.float32(p) * np.rint(x / np.float32(p))


class ResidueMatrix:
    """An integer matrix (rows x dimensions) by its remainders modulo small primes."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.largest = max(abs(int(values.max(initial=0))), abs(int(values.min(initial=0))))
        self.parts: dict[int, np.ndarray] = {}

    def part(self, p: int) -> np.ndarray:
        if p not in self.parts:
            self.parts[p] = _remainder((self.values % p).astype(np.float32), p)
        return self.parts[p]

    def products(self, other: ResidueMatrix) -> np.ndarray:
        """Inner products of all rows with all rows of ``other``, modulo 2^64."""
        width = self.values.shape[1]
        bound, span, primes = 4 * width * self.largest * other.largest + 1, 1, []
        while span <= bound:
            primes.append(PRIMES[len(primes)])
            span *= primes[-1]
        digits: list[np.ndarray] = []
        for i, p in enumerate(primes):  # mixed-radix digits, each next to zero
            a, b = self.part(p), other.part(p)
            rest = sum(_remainder(a[:, k : k + INNER] @ b[:, k : k + INNER].T, p) for k in range(0, width, INNER))
            for q, digit in zip(primes[:i], digits, strict=True):
                rest = _remainder(_remainder(rest - digit, p) * np.float32(pow(q, -1, p)), p)
            digits.append(_remainder(rest, p))
        total = np.zeros(digits[0].shape, dtype=np.int64)
        for p, digit in zip(reversed(primes), reversed(digits), strict=True):
            total = total * p + digit.astype(np.int64)
        return total


class _Block:
    """Rows in ascending order of their id, so that a stable sort by score settles ties."""

    def __init__(self, rows: pa.Table):
        ids = rows["vec_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], rows["label"].to_numpy()[order]
        self.values = ResidueMatrix(matrix(rows["vector"], np.int64)[order])

    def scores(self, asked: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        vectors = matrix(asked["vector"], np.int64)
        for at in range(0, len(vectors), ANCHORS):
            yield from enumerate(ResidueMatrix(vectors[at : at + ANCHORS]).products(self.values), at)

    def best(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The given rows, highest scores first."""
        return rows[np.argsort(~scores[rows], kind="stable")]


def _rows(schema: list[str], found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema)


def _positives(block: _Block, asked: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    anchors, labels, out = asked["anchor_id"].to_pylist(), asked["label"].to_pylist(), []
    for i, scores in block.scores(asked):
        rows = block.best(scores, np.flatnonzero((block.labels == labels[i]) & (block.ids != anchors[i])))[:k]
        out += [(anchors[i], int(block.ids[r]), int(scores[r])) for r in rows]
    yield _rows(["anchor_id", "positive_id", "positive_score"], out)


def _negatives(block: _Block, asked: pa.Table, k: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    anchors, labels, positives, out = (*(asked[c].to_pylist() for c in ("anchor_id", "label", "positives")), [])
    for i, scores in block.scores(asked):
        limits = [(-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100) for p in positives[i]]
        near = (block.labels != labels[i]) & (scores >= min(a for a, _ in limits)) & (scores <= max(b for _, b in limits))
        rows = block.best(scores, np.flatnonzero(near))
        for place, (p, (least, most)) in enumerate(zip(positives[i], limits, strict=True)):
            fit = rows[(scores[rows] >= least) & (scores[rows] <= most)][:k]
            out += [(anchors[i], place, p["id"], int(block.ids[r]), p["score"], int(scores[r])) for r in fit]
    yield _rows(["anchor_id", "place", "positive_id", "negative_id", "positive_score", "negative_score"], out)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    largest: int = LARGEST,
) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) where ``is_anchor`` holds:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as floor(256 x), and a score is the integer inner product with the anchor.
    An anchor's positives are its ``positives`` best other rows of the same label. For each, the
    ``negatives`` best rows of other labels are returned whose score lies within ``window``
    per cent of the positive's, both ends included; ranks count from 1, and ties go to the
    smaller ``vec_id``. A positive without such rows gives no row, nor does one of negative score.

    Rows without ``vec_id`` or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part. Of repeated rows of an anchor's id the smallest (label,
    vector) is the anchor; other rows of that id are no match for it. Repeated candidates each
    count, also as positives. Only vectors of equal length are compared. Components beyond 64 bits count as the
    largest such number, and scores beyond 64 bits wrap.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = usable_vectors(vectors).where("label is not null")
    wanted = [F.col("label").cast("long").alias("label"), whole.alias("vector")]
    anchors = (
        rows.where(is_anchor).select(F.col("vec_id").cast("long").alias("anchor_id"), F.struct(*wanted).alias("own"))
        .groupBy("anchor_id").agg(F.min("own").alias("own")).select("anchor_id", "own.*")
    )
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), *wanted)

    best = lambda df, keys, score, tie, k: df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    ).where(F.col("rank") <= k)
    near = best(
        scan_blocks(rows, anchors, _Block, lambda block, asked: _positives(block, asked, positives),
                    "anchor_id long, positive_id long, positive_score long", largest),
        ["anchor_id"], "positive_score", "positive_id", positives,
    )
    chosen = near.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    return best(
        scan_blocks(rows, anchors.join(chosen, "anchor_id"), _Block, lambda block, asked: _negatives(block, asked, negatives, window),
                    "anchor_id long, place long, positive_id long, negative_id long, positive_score long, negative_score long", largest),
        ["anchor_id", "place"], "negative_score", "negative_id", negatives,
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
