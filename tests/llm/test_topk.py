import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.llm import topk


def _plain(rows, every, k):
    fine = [(i, np.floor(np.array(v, dtype=np.float64) * 256).astype(np.int64)) for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in {i: v for i, v in fine if i % every == 0}.items():
        best = sorted((-int(v @ w), i) for i, w in fine if i != q and len(w) == len(v))[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.01, 1.0, 300.0])
def test_index_equals_products(scale):
    rng = np.random.default_rng(4)
    values = np.floor(rng.normal(size=(3000, 16)) * 64 * scale).astype(np.int64)
    values[::7] = values[0]
    index = topk.BitSlicedIndex(np.arange(3000), values)
    for q in range(0, 3000, 100):
        ids, scores = index.search(q, values[q], 5)
        full = values @ values[q]
        full[q] = -(1 << 62)
        want = np.lexsort((np.arange(3000), -full))[:5]
        assert ids.tolist() == want.tolist() and scores.tolist() == full[want].tolist()


def test_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, topk.nearest_embeddings(spark, sf001).collect())) == _plain(rows, 50, 5)


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (50, [-1.0, 0.5]), (51, None), (52, []),
            (53, [1.0, None]), (54, [float("nan"), 1.0]), (55, [float("inf"), 1.0]), (100, [0.0, 0.0]), (150, [1.0])]
    df = spark.createDataFrame([(i, v, 1, 1) for i, v in rows], "vec_id long, embedding array<float>, score int, values int")
    got = topk.top_matches(df, F.col("vec_id") % 50 == 0, largest=6)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 50, 5)
    assert topk.top_matches(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
