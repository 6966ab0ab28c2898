"""Stages that turn raw documents into a training corpus.

Each takes (spark, docs, source_dir) and returns the documents it keeps, with all their
columns; ``tokenize``, the last, returns token ids.

Texts reach Python tasks in Arrow batches, which Spark bounds by rows alone. As texts are long, the
stages lower the session's ``spark.sql.execution.arrow.maxRecordsPerBatch`` to ``BATCH`` if it is
higher, so that a batch takes a few megabytes on either side.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm import bpe, decontamination, language, ngram_join, secrets

BATCH = 1000


def _bound_batches(spark: SparkSession) -> None:
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH:
        spark.conf.set(name, BATCH)


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those far from every known language. If no
    document names its language, there is nothing to measure by, and only the former go."""
    _bound_batches(spark)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(~language.is_rejected(docs, model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest ``doc_id`` (of those,
    the text with the smallest hash). Documents are told apart by id and text, so different texts
    under one id each stay. Rows without ``doc_id``, and texts without words, stay."""
    _bound_batches(spark)
    return ngram_join.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table. Null texts hold none."""
    _bound_batches(spark)
    return decontamination.without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each secret in the texts by its kind; ``n_chars``, if there is one, follows the new
    text. Null texts stay null."""
    _bound_batches(spark)
    masked = secrets.masked_documents(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``doc_id``, the number of tokens, their ids, and a digest of the text decoded from them. A null
    text counts as empty."""
    _bound_batches(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    table = spark.sparkContext.broadcast(bpe.token_bytes(ranks))

    def values(ids: bytes) -> tuple[int, bytes, str]:
        return len(ids) // 4, ids, hashlib.sha256(bpe.decode(ids, table.value)).hexdigest()

    return bpe.encode_documents(docs, ranks, values, "n_tokens long, ids binary, decoded_sha256 string")
