import random
import zlib
from collections import defaultdict

import pytest

from panelscore.llm import sharding


def test_differencing_is_tight():
    # 8, 7, 6, 5, 4 in two shards: differencing leaves a difference of 2.
    places = sharding.differencing([(8,), (7,), (6,), (5,), (4,)], 2)
    sums = [0, 0]
    for x, (p,) in zip((8, 7, 6, 5, 4), places):
        sums[p] += x
    assert sorted(sums) == [14, 16]
    assert sharding.differencing([], 3) == []


def test_batches_of_groups(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randrange(1, 3000) + str(i)) for i in range(3000)]
    before = spark.conf.get(name := "spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set(name, 50)
    try:
        got = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    finally:
        spark.conf.set(name, before)
    sums = _check(rows, got, 7)
    assert max(sums) - min(sums) <= 0.001 * sum(sums)


def _check(rows, got, shards):
    want = sorted((d if d is not None else -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in got) == want
    slots, homes, sums = defaultdict(list), defaultdict(set), [0] * shards
    for r in got:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r.size].add(r.shard)
        sums[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    return sums


def test_hot_group_stands_alone(spark):
    rows = [(i, "x" * 50) for i in range(400)] + [(1000 + i, f"{i:040d}" * (1 + i % 7)) for i in range(600)]
    rows += [(None, None), (7, ""), (7, ""), (8, None)]
    df = spark.createDataFrame([(d, t, 0, 0) for d, t in rows], "doc_id long, text string, shard int, size int")
    sums = _check(rows, sharding.balanced_shards(df, 8).collect(), 8)
    assert sorted(sums)[-1] == 400 * 58
    assert max(sorted(sums)[:-1]) - min(sums) <= 300


def test_few_and_no_rows(spark):
    schema = "doc_id long, text string"
    assert sharding.balanced_shards(spark.createDataFrame([], schema)).count() == 0
    got = sharding.balanced_shards(spark.createDataFrame([(1, "a"), (2, "b")], schema)).collect()
    assert len({r.shard for r in got}) == 2


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_whole_table(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    sums = _check(rows, sharding.document_shards(spark, path).collect(), 24)
    assert max(sums) <= 1.05 * sum(sums) / 24 or folder == "sf0001"
