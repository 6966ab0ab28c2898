import numpy as np
from pyspark.sql import functions as F

from panelscore.llm import neighbours


def _plain(rows, every, k):
    fine = [(i, np.array(v, dtype=np.float64)) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, v in fine:
        if q % every == 0:
            best = sorted((-float((v * w).sum()), i) for i, w in fine if i != q and len(w) == len(v))[:k]
            out[q] = [(i, -s) for s, i in best]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def _recall(got, want):
    return sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want) / sum(map(len, want.values()))


def test_recall_over_a_whole_table(spark, data_root):
    source = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()]
    got, want = _found(neighbours.embedding_neighbours(spark, source)), _plain(rows, 20, 20)
    assert got.keys() == want.keys() and all(len(got[q]) == 20 for q in want)
    assert _recall(got, want) > 0.97
    vectors = dict(rows)
    for q, found in got.items():
        for i, score in found:
            assert abs(score - np.dot(np.array(vectors[q], float), np.array(vectors[i], float))) < 1e-12


def test_codes_find_neighbours_in_off_centre_data_of_any_width():
    rng = np.random.default_rng(1)
    for width in (3, 64, 100):
        values = rng.normal(size=(4000, width)) * rng.uniform(0.1, 3, size=(4000, 1)) + 2
        values[100:1500] = values[100]  # a third are copies
        codes, hits = neighbours.OneBitCodes(np.arange(4000), values), 0
        for q in range(0, 4000, 40):
            ids, _ = codes.search(q, values[q], 20)
            score = (values * values[q]).sum(axis=1)
            score[q] = -np.inf
            hits += len(set(ids) & set(np.lexsort((np.arange(4000), -score))[:20]))
        assert hits / 2000 > 0.95


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, 0.5]), (4, None), (5, []), (6, [1.0, None]),
            (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (20, [0.0, 0.0]), (40, [1.0]), (60, [3.0, -1.0])]
    df = spark.createDataFrame([(i, v, 1, 1, 1) for i, v in rows], "vec_id long, embedding array<float>, score int, block int, width int")
    want = {q: found for q, found in _plain(rows, 20, 3).items() if found}
    for largest in (2, 6, 1 << 20):  # numbers in a block
        assert _found(neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=3, largest=largest)) == want
    again = df.union(df.where("vec_id = 60")).union(df.where("vec_id = 3")).union(df.withColumn("vec_id", F.lit(None).cast("long")))
    got = _found(neighbours.nearest_neighbours(again, F.col("vec_id") % 20 == 0, k=9))
    assert [i for i, _ in got[60]] == [0, 1, 2, 3, 3] and [i for i, _ in got[0]] == [1, 2, 60, 60, 3, 3]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
