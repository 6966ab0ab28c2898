"""Keyed merge of a recomputed table into a written one, committed whole.

A merged table is a folder of versions ``v=<n>``. A run reads the latest committed
version, joins it with the new rows on the key, and writes the next version holding
the unchanged, updated and inserted rows (vanished keys are left out). Spark's job
commit writes ``_SUCCESS`` only after every part is in place, and readers take the
highest version that has it, so a run that stops midway leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscore.plans.panel import PANEL_COLUMNS, panel_frame
from panelscore.session import result_table
from panelscore.sources.parts import children, hadoop_path

VERSION_PREFIX = "v="
FORMER = "_former"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose write completed."""
    root, fs = hadoop_path(spark, table)
    if not fs.exists(root):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def _all_versions(spark: SparkSession, table: str) -> list[int]:
    """Every version folder: committed, left behind by a stopped run, or set aside."""
    names = children(spark, table) + children(spark, f"{table}/{FORMER}")
    return [int(n[len(VERSION_PREFIX):]) for n in names if n.startswith(VERSION_PREFIX) and n[len(VERSION_PREFIX):].isdigit()]


def read_current(spark: SparkSession, table: str, schema) -> DataFrame | None:
    """The latest committed version of ``table``, or None when there is none."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{table}/{VERSION_PREFIX}{versions[-1]}")


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return it read back. Once it is committed, earlier
    versions are set aside in a folder that Spark's readers pass over, so that reading the table's
    folder gives this result alone; nothing is deleted. A frame that still reads an earlier version
    has to be used before the next run."""
    spark = df.sparkSession
    name = f"{VERSION_PREFIX}{max([0, *_all_versions(spark, table)]) + 1}"
    df.write.mode("errorifexists").parquet(f"{table}/{name}")
    aside, fs = hadoop_path(spark, f"{table}/{FORMER}")
    fs.mkdirs(aside)
    for old in children(spark, table):
        if old.startswith(VERSION_PREFIX) and old != name:
            fs.rename(hadoop_path(spark, f"{table}/{old}")[0], hadoop_path(spark, f"{table}/{FORMER}/{old}")[0])
    return spark.read.schema(df.schema).parquet(f"{table}/{name}")


def change_summary(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: 'insert', 'update', 'delete' or 'keep'."""
    values = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*values).alias("_old"))
    n = new.select(*keys, F.struct(*values).alias("_new"))
    j = o.join(n, list(keys), "full_outer")
    action = (
        F.when(F.col("_old").isNull(), "insert")
        .when(F.col("_new").isNull(), "delete")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "keep")
        .otherwise("update")
    )
    return j.select(*keys, action.alias("action"), "_old", "_new")


def merge_into(spark: SparkSession, new: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Merge ``new`` into ``table`` by ``keys`` as a new committed version; returns the
    merged table read back. A key twice in ``new`` fails the job."""
    counted = new.withColumn("_dups", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    checked = counted.filter(
        F.when(F.col("_dups") > 1, F.raise_error(F.lit("a key occurs twice in the merge input"))).otherwise(F.lit(True))
    ).drop("_dups")
    versions = committed_versions(spark, table)
    nxt = max([0, *versions, *_all_versions(spark, table)]) + 1
    target = f"{table}/{VERSION_PREFIX}{nxt}"
    if versions:
        old = spark.read.schema(new.schema).parquet(f"{table}/{VERSION_PREFIX}{versions[-1]}")
        changes = change_summary(old, checked, keys)
        values = [c for c in new.columns if c not in keys]
        merged = changes.filter(F.col("action") != "delete").select(
            *keys,
            *[F.when(F.col("action") == "keep", F.col(f"_old.{c}")).otherwise(F.col(f"_new.{c}")).alias(c) for c in values],
        ).select(*new.columns)
    else:
        merged = checked
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(new.schema).parquet(target)


def panel_daily_merge(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Recompute the panel from the current inputs and merge it into the written panel
    table by (geo_code, obs_date)."""
    table = table or result_table(spark, "panel_daily_merge")
    return merge_into(spark, panel_frame(spark, source_dir).select(*PANEL_COLUMNS), table, ["geo_code", "obs_date"])
