import hashlib
import random

import pytest

from panelscore.llm import repeats


def _plain(rows, length=100):
    """Every string of ``length`` bytes in order of (doc_id, start); all but the first go."""
    seen, out = set(), []
    for doc, text in sorted(rows):
        data, gone = text.encode(), [False] * len(text.encode())
        for p in range(len(data) - length + 1):
            s = data[p : p + length]
            if s in seen:
                gone[p : p + length] = [True] * length
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def _got(df):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect())


@pytest.mark.parametrize("spread", [2000, 2])
def test_equals_all_strings(spark, spread):
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [word(n) for n in (60, 99, 100, 101, 130, 250, 900)]
    texts = ["".join(rng.choice(passages)[rng.randrange(20) :] if rng.random() < 0.5 else word(rng.randrange(90)) for _ in range(rng.randrange(8)))
             for _ in range(250)]
    texts += ["", "a" * 500, "a" * 99, "ab" * 300, "x" + "ab" * 200, passages[3], passages[3]]
    rng.shuffle(texts)
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(d, t, 0, 1) for d, t in rows], "doc_id long, text string, id int, block int")
    assert _got(repeats.remove_repeats(df, spread=spread)) == _plain(rows)


def test_common_passage_is_sent_once_per_block(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = word(160)
    rows = [(i, word(60) + passage + word(60)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert _got(repeats.remove_repeats(df, spread=100)) == _plain(rows)
    first, others = repeats._first_strings((s, (d, 0, 0)) for s, d in [(b"x", 3), (b"y", 2), (b"x", 1), (b"x", 2)])
    assert first == {b"x": (1, 0, 0), b"y": (2, 0, 0)} and sorted(others) == [(2, 0, 0), (3, 0, 0)]


def test_long_texts_in_pieces(monkeypatch):
    import numpy as np

    data = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    whole = repeats.anchors(data)
    monkeypatch.setattr(repeats, "PIECE", 777)
    pieces = repeats.anchors(data)
    starts = lambda found: [(p, a) for a, b, c in zip(*found[2:]) for p in range(b, c + 1)]
    assert starts(whole) == starts(pieces)


def test_odd_rows(spark):
    a, b = "q" + "".join(map(str, range(100))), "r" + "".join(map(str, range(100, 190)))
    rows = [(5, a), (5, a), (None, a), (7, None), (7, ""), (8, b), (8, "x" + b)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = lambda d: sorted((r.n_bytes, r.n_removed) for r in got if r.doc_id == d)
    assert removed(5) == [(191, 0)] * 2 and removed(None) == [(191, 191)] and removed(7) == [(0, 0)] * 2
    assert sum(r[1] for r in removed(8)) == len(b)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, sf0001):
    rows = [(d, t or "") for d, t in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeats.document_repeats(spark, sf0001).collect())) == _plain(rows)
