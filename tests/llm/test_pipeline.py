import corpus_pipeline
from panelscore.llm import secrets, stages
from panelscore.llm.tables import stored


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows, counts = docs.count(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf001), "test")
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes, name
        counts.append(kept.count())
        docs = kept
    assert rows >= counts[0] > 0.97 * rows and counts[0] > counts[1] > counts[2] == counts[3] > 0.7 * rows
    assert not any(secrets.find_secrets(r.text) for r in docs.select("text").collect())
    tokens = stages.tokenize(spark, docs, sf001)
    from pyspark.sql import functions as F

    assert tokens.join(docs, "doc_id").where(F.sha2("text", 256) == F.col("decoded_sha256")).count() == counts[-1]


def test_odd_documents(spark, sf001):
    rows = [(None, None, None, None, None), (1, "", "en", "s", 0), (1, "The of and", None, None, None), (1, "The of and", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for empty in (docs, docs.limit(0)):
        df = empty
        for _, stage in corpus_pipeline.STAGES:
            df = stage(spark, df, sf001)
        assert df.count() == (1 if empty is docs else 0)


def test_no_text_is_lost_when_ids_repeat(spark):
    """Made-up texts: one is copied under another id, and ids stand for several texts."""
    text = {k: " ".join(f"{k}{i}" for i in range(40)) for k in "abcde"}
    rows = [(1, text["a"]), (1, text["b"]), (2, text["c"]), (2, text["d"]), (3, text["a"]), (3, text["a"] + " more"), (3, text["e"]),
            (3, text["e"]), (None, text["a"]), (4, None), (4, ""), (0, text["b"] + " more")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, component long")
    got = sorted(((r.doc_id, r.text) for r in stages.drop_near_duplicates(spark, docs, "").collect()), key=str)
    want = [(1, text["a"]), (2, text["c"]), (2, text["d"]), (3, text["e"]), (None, text["a"]), (4, None), (4, ""), (0, text["b"] + " more")]
    assert got == sorted(want, key=str)
