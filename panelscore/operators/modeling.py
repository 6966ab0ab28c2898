"""Model preparation: feature arrays, entity and day ordinals, time-based and seeded
splits, class-balanced weights.

Identity and splits are derived from keys (entity code, date, row id), never from row
positions, so they do not depend on file order or partitioning. Global quantities (the
first day, the number of days, class counts) are single aggregates; the entity ordinal
is a distributed rank over the distinct entities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.operators.ordering import ordered_index


def add_panel_index(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Add ``entity_index`` (zero-based rank of the entity among the distinct entities,
    ascending) and ``day_index`` (days since the earliest period)."""
    ranks = ordered_index(df.select(entity).distinct(), [entity], "entity_index")
    first = df.agg(F.min(period)).first()[0]
    return df.join(ranks, entity).withColumns({
        "entity_index": F.col("entity_index").cast("int"),
        "day_index": F.datediff(F.col(period), F.lit(first)).cast("int"),
    })


def feature_array(columns: Sequence[str]):
    """``array<double>`` of the given columns, in order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def power_terms(columns: Sequence[str], degrees: Sequence[int] = (2, 3)) -> dict[str, object]:
    """``square_<c>`` / ``cube_<c>`` (or ``pow<k>_<c>``) columns; no cross terms."""
    names = {2: "square", 3: "cube"}
    out = {}
    for k in degrees:
        for c in columns:
            out[f"{names.get(k, f'pow{k}')}_{c}"] = F.pow(F.col(c).cast("double"), F.lit(float(k)))
    return out


def day_count(df: DataFrame, day: str = "day_index") -> int:
    """Number of days: the largest day index plus one."""
    return int(df.agg(F.max(day)).first()[0]) + 1


def time_split(df: DataFrame, ratio: float = 0.8, day: str = "day_index") -> DataFrame:
    """``split``: 'train' for the first ``int(D * ratio)`` days, else 'test'."""
    if not 0 < ratio < 1:
        raise ValueError("ratio must lie strictly between 0 and 1")
    cut = int(day_count(df, day) * ratio)
    return df.withColumn("split", F.when(F.col(day) < cut, "train").otherwise("test"))


def burn_in_split(df: DataFrame, cut: float = 0.3, ratio: float = 0.8, day: str = "day_index") -> DataFrame:
    """``split``: 'discard' before ``int(D * cut)``, 'train' before ``int(D * ratio)``,
    else 'test'. Requires ``0 <= cut < ratio < 1``."""
    if not 0 <= cut < ratio < 1:
        raise ValueError("need 0 <= cut < ratio < 1")
    days = day_count(df, day)
    lo, hi = int(days * cut), int(days * ratio)
    return df.withColumn(
        "split",
        F.when(F.col(day) < lo, "discard").when(F.col(day) < hi, "train").otherwise("test"),
    )


def tail_holdout(df: DataFrame, days: int = 20, day: str = "day_index") -> DataFrame:
    """``split``: 'test' for the last ``days`` days, else 'train'."""
    last = day_count(df, day) - 1
    return df.withColumn("split", F.when(F.col(day) > last - days, "test").otherwise("train"))


def random_split(
    df: DataFrame,
    key: str | Sequence[str],
    test_ratio: float = 0.2,
    seed: int = 42,
    bucket_bits: int = 20,
    exact: bool = True,
) -> DataFrame:
    """Seeded split that depends only on the seed and the key.

    With ``exact`` (the default) exactly ``int(n * test_ratio)`` rows are 'test': those
    with the smallest ``xxhash64(seed, key)`` (ties by key). The hash's top bits bucket
    the rows; bucket counts (at most ``2**bucket_bits`` rows) locate the boundary
    bucket, and only that bucket is ranked row by row. Without ``exact`` a row is 'test'
    when its hash falls in the lowest ``test_ratio`` of the hash range, in one pass.
    ``key`` is one column or several that together identify a row."""
    if not 0 <= test_ratio <= 1:
        raise ValueError("test_ratio must lie in [0, 1]")
    keys = [key] if isinstance(key, str) else list(key)
    if not exact:
        u = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).cast("double") / F.lit(float(2**64)) + F.lit(0.5)
        return df.withColumn("split", F.when(u < F.lit(test_ratio), "test").otherwise("train"))
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]))
    h = h.withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    n = h.count()
    k = int(n * test_ratio)
    counts = h.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    cum = counts.select(
        "_b", "_n", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_before")
    )
    edge = cum.filter((F.col("_before") < k) & (F.col("_before") + F.col("_n") >= k)).collect()
    if k == 0 or not edge:
        return df.withColumn("split", F.lit("train"))
    b_edge, need = edge[0]["_b"], k - edge[0]["_before"]
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *keys))
    inside = h.filter(F.col("_b") == b_edge).withColumn("_r", rank).select(*keys, (F.col("_r") <= need).alias("_in"))
    out = h.join(inside, keys, "left").withColumn(
        "split",
        F.when(F.col("_b") < b_edge, "test")
        .when((F.col("_b") == b_edge) & F.col("_in"), "test")
        .otherwise("train"),
    )
    return out.drop("_h", "_b", "_in")


def balanced_weights(df: DataFrame, label: str = "label", name: str = "weight", classes: int = 2) -> DataFrame:
    """``weight = n / (classes * n_label)`` so that each class carries equal weight; a class
    without rows still counts."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_label"))
    every = Window.partitionBy()  # over the class counts: one row per class
    per_class = counts.select(
        label,
        (F.sum("_n_label").over(every) / (F.lit(classes) * F.col("_n_label"))).alias(name),
    )
    return df.join(F.broadcast(per_class), label)
