import hashlib
import os

import numpy as np
import pytest
import regex
import tiktoken

from panelscore.llm import bpe


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def _want(library, text):
    ids = np.array(library.encode_ordinary(text or ""), dtype="<u4")
    return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()


def test_splits_agree():
    rng = np.random.default_rng(2)
    pieces = list("ab'sdtrevml  \n\t12_-.é²½ß\xa0\x85\x1c漢字Ⅷ٣") + ["'re", " x", "'ll"]
    split, full = bpe.text_splitter(), regex.compile(bpe.PATTERN).findall
    for _ in range(5000):
        text = "".join(rng.choice(pieces, rng.integers(1, 20)))
        assert split(text) == full(text)


@pytest.mark.parametrize("frequent", [300_000, 5])
def test_equals_the_library(spark, sf0001, library, monkeypatch, frequent):
    monkeypatch.setattr(bpe, "FREQUENT", frequent)
    got = sorted((r.doc_id, tuple(r)[1:]) for r in bpe.document_tokens(spark, sf0001).collect())
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert got == sorted((d, _want(library, t)) for d, t in rows)


def test_odd_rows(spark, library):
    texts = [None, "", " ", "\n\n  x", "a\0b", "<|endoftext|>", "漢字 と かな", "I'll we're 'S", "x" * 50_000, "é" * 999, "1²½ Ⅷ"]
    rows = [(i % 3 if i else None, t, 9) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, block int")
    key = lambda x: (x[0] if x[0] is not None else -1, x[1:])
    got = sorted((tuple(r) for r in bpe.tokenized_documents(df).collect()), key=key)
    assert got == sorted(((d, *_want(library, t)) for d, t, _ in rows), key=key)
    assert bpe.tokenized_documents(df.limit(0)).count() == 0
