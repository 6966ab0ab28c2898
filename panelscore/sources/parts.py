"""Partitioned tables whose partitions are replaced all at once or not at all.

A store is a folder with any number of tables and a log of commits::

    <store>/<table>/run=<id>/<column>=<value>/part-...parquet
    <store>/commits/<number>

Each run writes its rows into folders of its own and then one commit record, which names the
current folder of every partition of every table. The record appears by a single rename. A
run that stops before it leaves the former record in force, and readers, who follow the
latest record, never look at the stopped run's files; so several tables change together.
Superseded folders stay until the owner of the store clears them (``superseded_runs`` lists
them). One writer at a time: a second one fails at its commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "commits"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Replacement(NamedTuple):
    """New rows of some partitions (``column``) of ``table``. ``touched`` holds, in a column of the same
    name, further partitions that are replaced: without new rows they become empty."""

    table: str
    rows: DataFrame
    column: str
    touched: DataFrame | None = None


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whatever store it is in."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    p, fs = hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def _latest(spark: SparkSession, store: str) -> tuple[int, dict[str, dict[str, str]]]:
    """The last commit's number, and per table the folder of each partition value."""
    numbers = [int(n) for n in children(spark, f"{store}/{COMMITS}") if n.isdigit()]
    if not numbers:
        return 0, {}
    record = spark.read.text(f"{store}/{COMMITS}/{max(numbers)}", wholetext=True).first()[0]
    return max(numbers), json.loads(record)


def _publish(spark: SparkSession, store: str, number: int, tables: dict[str, dict[str, str]]) -> None:
    """Write the commit record beside the log, then rename it into place."""
    target, fs = hadoop_path(spark, f"{store}/{COMMITS}/{number}")
    draft, _ = hadoop_path(spark, f"{store}/{COMMITS}/_{number}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(tables, sort_keys=True), "utf-8"))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"commit {number} of {store} was made by another run")


def replace_parts(spark: SparkSession, store: str, *changes: Replacement) -> None:
    """Replace partitions of one or more tables of ``store`` in one commit. The rows may be
    computed from the store's current tables."""
    number, tables = _latest(spark, store)
    run = f"run=r{uuid.uuid4().hex}"
    for table, rows, column, touched in changes:
        rows.write.partitionBy(column).parquet(f"{store}/{table}/{run}")
        current = tables.setdefault(table, {})
        if touched is not None:
            for (value,) in touched.select(F.col(column).cast("string")).distinct().collect():
                current.pop(NULL_PARTITION if value is None else value, None)
        for name in children(spark, f"{store}/{table}/{run}"):
            if name.startswith(f"{column}="):
                current[unquote(name.partition("=")[2])] = f"{run}/{name}"
    _publish(spark, store, number + 1, tables)


def read_parts(
    spark: SparkSession, store: str, table: str, schema: str, values: Collection[object] | None = None
) -> DataFrame:
    """The current rows of a table with ``schema``, which includes the partition column; of the
    partitions ``values`` only, if given."""
    fields = T.StructType.fromDDL(schema)
    current = _latest(spark, store)[1].get(table, {})
    wanted = None if values is None else {NULL_PARTITION if v is None else str(v) for v in values}
    paths = [f"{store}/{table}/{folder}" for value, folder in sorted(current.items()) if wanted is None or value in wanted]
    if not paths:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).option("basePath", f"{store}/{table}").parquet(*paths).select(*fields.names)


def superseded_runs(spark: SparkSession, store: str, table: str) -> list[str]:
    """Run folders of a table that no longer hold any current partition."""
    used = {folder.partition("/")[0] for folder in _latest(spark, store)[1].get(table, {}).values()}
    return sorted(f"{store}/{table}/{name}" for name in children(spark, f"{store}/{table}") if name not in used)
