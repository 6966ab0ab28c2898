"""A training corpus from raw documents, in five stages.

``run`` writes every stage's result as Parquet and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelscore.llm import stages
from panelscore.llm.tables import stored

STAGES = [
    ("language", stages.identify_language),
    ("near duplicates", stages.drop_near_duplicates),
    ("benchmark leaks", stages.drop_benchmark_leaks),
    ("secrets", stages.mask_secrets),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
