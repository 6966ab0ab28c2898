import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.llm import hard_negatives


@pytest.mark.parametrize("width,largest", [(1, 1), (7, 300), (64, 40_000), (2500, 900), (3, 1_500_000_000)])
def test_residues_give_exact_products(width, largest):
    rng = np.random.default_rng(width)
    a = rng.integers(-largest, largest, size=(40, width), endpoint=True)
    b = rng.integers(-largest, largest, size=(90, width), endpoint=True)
    a[0], b[0], b[1] = largest, largest, -largest
    matrix = hard_negatives.ResidueMatrix
    assert (matrix(a).products(matrix(b)) == a @ b.T).all()


def plain_negatives(rows, every, positives=5, negatives=3, window=(50, 95)):
    """All products, row by row."""
    fine = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in fine:
        if i % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, m) for j, m, w in fine if j != i and len(w) == len(v))
        for s, j, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [(t, k) for t, k, m in scored if m != label and window[0] * -s <= 100 * -t <= window[1] * -s][:negatives]
            out += [(i, j, n + 1, k, -s, -t) for n, (t, k) in enumerate(fit)]
    return sorted(out)


def test_whole_table(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0).collect()))
    assert got == plain_negatives(rows, 50) and len(got) > 100


def test_ties_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.integers(-1, 3, size=3)], int(rng.integers(0, 3))) for i in range(120)]
    rows += [(None, [1.0, 1.0, 1.0], 1), (150, None, 1), (200, [1.0, None, 1.0], 1), (250, [], 2), (300, [1.0, 1.0, 1.0], None),
             (350, [float("nan"), 1.0, 1.0], 2), (400, [2.0], 1), (401, [2.0], 1), (402, [1.5], 0), (450, [0.0, 0.0, 0.0], 1)]
    rows += [rows[3], rows[3], rows[7]]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows], "vec_id long, embedding array<float>, label int, rank int, block int")
    for largest in (60, 1 << 20):  # numbers in a block
        got = sorted(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 50 == 0, largest=largest).collect()))
        assert got == plain_negatives(rows, 50)
    assert (400, 401, 1, 402, 512 * 512, 512 * 384) in got
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
