import random

import pytest

from panelscore.llm import decontamination as d


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        assert d.common_subsequence(a, b) == row[-1]


def _made_up(spark, sf):
    """Made-up leaks: items in the midst of clean texts, whole, edited, and only their start."""
    rng = random.Random(2)
    docs = [r.text for r in spark.read.parquet(f"{sf}/documents.parquet").select("text").collect() if r.text]
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf}/benchmark.parquet").collect()}
    holds = lambda t: any(i.lower() in t.lower() for i in items.values())
    clean = [t for t in docs if not holds(t)][:300]
    rows, want = [(k, t) for k, t in enumerate(clean)], set()
    for k, (item, text) in enumerate(items.items()):
        host, words = clean[k % len(clean)].split(" "), text.split(" ")
        edited = [w for w in words if rng.random() > 0.1]
        for n, part in enumerate((words, edited, words[: len(words) // 3])):
            at = rng.randrange(len(host) + 1)
            rows.append((1000 * (n + 1) + k, " ".join(host[:at] + part + host[at:])))
            if n < 2:
                want.add((1000 * (n + 1) + k, item))
    return rows, want


def test_finds_planted_items(spark, sf001):
    rows, want = _made_up(spark, sf001)
    df = spark.createDataFrame([(i, t, 1, 0.5) for i, t in rows], "doc_id long, text string, item_id int, share double").repartition(4)
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    got = {(r.doc_id, r.item_id) for r in d.find_leaks(df, items).collect()}
    assert len(want & got) >= 0.97 * len(want)
    assert all((i, k) in got for i, k in want if i < 2000)
    assert not {i for i, _ in got} - {i for i, _ in want}
    kept = d.without_leaks(df, items)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {i for i, _ in got}


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    want = {(r.doc_id, i.item_id) for r in docs for i in items if r.text and i.text.lower() in r.text.lower()}
    got = {(r.doc_id, r.item_id) for r in d.benchmark_leaks(spark, sf001).collect()}
    assert want and want <= got and len(got - want) <= 0.1 * len(want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b c d e f g h i"), (2, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "a b c d e f g h i"), (4, "x"), (None, "x y z")], "item_id long, text string")
    assert sorted((r.doc_id or 0, r.item_id) for r in d.find_leaks(docs, items).collect()) == [(0, 3), (2, 4)]
    assert d.find_leaks(docs, items.limit(0)).count() == 0
    assert d.find_leaks(docs.limit(0), items).count() == 0
    assert d.without_leaks(docs, items).count() == 2


def test_short_items_are_whole_phrases(spark):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice("abcde") for _ in range(n))
    texts, phrases = [draw(rng.randrange(12)) for _ in range(200)], [draw(n) for n in range(1, 8) for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(phrases)), "item_id long, text string")
    want = sorted((i, k) for i, t in enumerate(texts) for k, p in enumerate(phrases) if f" {p} " in f" {t} ")
    assert sorted((r.doc_id, r.item_id) for r in d.find_leaks(docs, items).collect()) == want


def test_blocks_change_nothing(spark, sf001, monkeypatch):
    docs = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(2000).collect()]
    items = d.benchmark_items((r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect())
    space = d.fit_latent_space(spark.read.parquet(f"{sf001}/documents.parquet"))
    whole = list(d.LeakFinder(space, items).find(docs))
    monkeypatch.setattr(d, "_BLOCK", 37)
    assert any(whole) and list(d.LeakFinder(space, items).find(docs)) == whole
