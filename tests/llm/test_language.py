from pyspark.sql import functions as F

from panelscore.llm import language


def test_held_out_accuracy(spark, sf001):
    got = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert got.count() == docs.count()
    r = got.where("held_out").join(docs, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.avg(F.col("rejected").cast("int")).alias("lost"),
        F.min("score").alias("low"), F.max("score").alias("high"),
    ).first()
    assert r.right > 0.97 and r.lost < 0.01 and 0 <= r.low <= r.high <= 1


def test_rejects_what_is_far_and_marks_what_has_no_letters(spark, sf001):
    model = language.fit_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = [(1, None), (2, ""), (3, "12 %% 9"), (4, "Привет как дела мир это письмо " * 5), (5, "the and of that this the with " * 9)]
    df = spark.createDataFrame([(d, t, 0.5, "x") for d, t in rows], "doc_id long, text string, score double, lang string")
    got = {r.doc_id: r for r in language.predict_languages(df, model).collect()}
    assert [(got[k].lang_pred, got[k].score) for k in (1, 2, 3)] == [("und", 0.0)] * 3
    assert [got[k].rejected for k in range(1, 6)] == [True, True, True, True, False]
    assert got[5].lang_pred == "en" and got[5].lang == "x"


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(df)
    assert language.predict_languages(df, model).first().lang_pred == "und"
    assert language.predict_languages(df.limit(0), model).count() == 0
