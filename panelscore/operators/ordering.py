"""Operators that depend on a global row order, computed without a single-task window.

A window with an ORDER BY and no PARTITION BY moves every row into one task. Here the
rows are range-partitioned on the order keys instead; each partition numbers its rows
with a partitioned window, and a per-partition summary, whose size is the partition
count and not the data, gives each partition its offset. The summary is broadcast; its
bound is the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.session import materialize

_PART = "_part"
_POS = "_pos"


def _ranged(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id())
    # Freeze the partition numbers: a recomputed task must see the same split.
    return materialize(ranged)


def ordered_index(
    df: DataFrame, order: Sequence[str], name: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ascending ``order``
    (ties broken arbitrarily but consistently)."""
    ranged = _ranged(df, order, partitions)
    w = Window.partitionBy(_PART).orderBy(*order)
    local = ranged.withColumn(_POS, F.row_number().over(w))
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_offset") + F.col(_POS) - 1)
        .drop(_PART, _POS, "_offset")
    )


def ordered_runs(
    df: DataFrame,
    order: Sequence[str],
    key: str,
    run: str = "run_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``run``: runs are maximal blocks of consecutive rows, in ascending
    ``order``, with the same ``key`` (NULL equal to NULL), numbered from 1."""
    ranged = _ranged(df, order, partitions)
    w = Window.partitionBy(_PART).orderBy(*order)
    local = ranged.withColumn(_POS, F.row_number().over(w)).withColumn(
        "_prev", F.lag(key).over(w)
    )
    # Last key of each partition, and of the nearest earlier non-empty partition.
    tails = local.groupBy(_PART).agg(F.max_by(F.struct(F.col(key).alias("k")), _POS).alias("_last"))
    tails = tails.select(
        _PART,
        F.lag("_last").over(Window.orderBy(_PART)).alias("_before"),
    )
    flagged = local.join(F.broadcast(tails), _PART).withColumn(
        "_start",
        F.when(
            F.col(_POS) > 1, ~F.col(key).eqNullSafe(F.col("_prev"))
        ).otherwise(
            F.col("_before").isNull() | ~F.col(key).eqNullSafe(F.col("_before.k"))
        ).cast("long"),
    )
    flagged = flagged.withColumn(
        "_local_run",
        F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    starts = flagged.groupBy(_PART).agg(F.sum("_start").alias("_starts"))
    offsets = starts.select(
        _PART,
        (F.sum("_starts").over(Window.orderBy(_PART)) - F.col("_starts")).alias("_offset"),
    )
    return (
        flagged.join(F.broadcast(offsets), _PART)
        .withColumn(run, F.col("_offset") + F.col("_local_run"))
        .drop(_PART, _POS, "_prev", "_before", "_start", "_local_run", "_offset")
    )


def running_totals(
    df: DataFrame, group: str, order: str, values: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Add ``<value>_upto`` for each of ``values``: its sum over the rows of the same ``group`` up to and
    including this one in ascending ``order``, which must be unique within a group. A
    group of any size is spread over the range partitions."""
    ranged = _ranged(df, [group, order], partitions)
    w = Window.partitionBy(_PART, group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ranged.groupBy(_PART, group).agg(*[F.sum(v).alias(v) for v in values])
    # One row per partition and group in it, so at most partitions + groups of them.
    before = Window.partitionBy(group).orderBy(_PART)
    offsets = sums.select(_PART, group, *[(F.sum(v).over(before) - F.col(v)).alias(f"_{v}") for v in values])
    return ranged.join(offsets, [_PART, group]).select(
        *df.columns, *[(F.sum(v).over(w) + F.col(f"_{v}")).alias(f"{v}_upto") for v in values]
    )
