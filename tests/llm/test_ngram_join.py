import random

import pytest

from panelscore.llm import ngram_join
from tests.llm.brute import similarity_groups

SCHEMA = "doc_id long, text string, n_chars long, component long"


def _frame(spark, rows):
    return spark.createDataFrame([(d, t, 1, 2) for d, t in rows], SCHEMA)


def _made_up(seed=3):
    """Made-up texts: families of edited copies, passages that many texts share, short and
    odd texts, exact copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(60)]
    texts = []
    for length in (7, 12, 30, 80, 200, 700):
        base = [word() for _ in range(length)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, length // 20))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    for extra in (5, 10, 15, 30, 60):
        texts += [" ".join(passage + [word() for _ in range(extra)]) for _ in range(20)]
    texts += [None, "", " \n\t", "one", "ONE", "One two", "a b c d e", "a  b\nc d E", "é è ê", "É è ê"]
    texts += [texts[0]] * 50
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("max_group,block", [(32, 1024), (3, 8), (8, 16)])
def test_equals_all_pairs(spark, max_group, block):
    rows = _made_up()
    got = ngram_join.similar_documents(_frame(spark, rows), max_group=max_group, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == similarity_groups(rows)


def test_odd_rows(spark):
    rows = [(1, "x y z"), (1, "x y z"), (1, "q"), (None, "x y z"), (5, None)]
    got = ngram_join.similar_documents(_frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in got if r.doc_id) == [
        (1, 1, 1), (1, 1, 1), (1, 1, 1), (5, 0, 5)]
    assert [(r.n_shingles, r.component_id) for r in got if r.doc_id is None] == [(1, None)]
    assert ngram_join.similar_documents(_frame(spark, [])).count() == 0


def test_whole_table(spark, sf001):
    got = ngram_join.near_duplicate_groups(spark, sf001).collect()
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == similarity_groups(rows)
