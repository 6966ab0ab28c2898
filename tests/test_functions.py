import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelscore.functions.columns import (
    binary_target, excluding, guarded_rate, level_by_cuts, parse_date, ratio, suffix, valid_reading,
)
from panelscore.operators.ordering import ordered_index, ordered_runs
from panelscore.operators.reshape import date_spine


def test_binary_target_inclusive_flag(spark):
    df = spark.createDataFrame([(0.01,), (0.009,), (0.02,), (None,), (float("nan"),)], "r double")
    got = df.select(binary_target("r", 0.01).alias("a"), binary_target("r", 0.01, inclusive=False).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(1, 2), (1, 1), (2, 2), (None, None), (None, None)]


def test_levels_are_right_closed(spark):
    df = spark.createDataFrame([(750.0,), (750.1,), (1000.0,), (1001.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(level_by_cuts("x", (750, 1000))).collect()] == [1, 2, 2, 3, None, None]


def test_rates(spark):
    df = spark.createDataFrame([(3.0, 0.0), (1.0, 4.0), (None, 2.0)], "n double, d double")
    got = df.select(guarded_rate("n", "d").alias("g"), ratio("n", "d").alias("r")).collect()
    assert [(r.g, r.r) for r in got] == [(0.0, None), (0.25, 0.25), (None, None)]


def test_date_formats(spark):
    df = spark.createDataFrame([("2020/1/5",), ("2020/01/05",), ("01/05/2020",)], "s string")
    got = df.select(parse_date("s", ["yyyy/M/d", "MM/dd/yyyy"])).collect()
    assert {r[0] for r in got} == {dt.date(2020, 1, 5)}


def test_date_spine_crosses_month(spark):
    got = spark.range(1).select(F.explode(date_spine(dt.date(2021, 2, 28), dt.date(2021, 3, 1)))).collect()
    assert [r[0] for r in got] == [dt.date(2021, 2, 28), dt.date(2021, 3, 1)]


def test_valid_readings_and_mean(spark):
    df = spark.createDataFrame([("10",), ("0",), ("x",), ("21",), ("105",), (" 7",), ("000",)], "t string")
    vals = [r[0] for r in df.select(valid_reading("t")).collect()]
    assert vals == [10, None, None, 21, 105, None, None]
    mean = df.limit(4).select(F.avg(valid_reading("t"))).first()[0]
    assert mean == 15.5


def test_runs_follow_global_order(spark):
    df = spark.createDataFrame([(1, "A", 1), (2, "A", 3), (3, "B", 5), (4, "A", 7)], "o int, k string, v int")
    runs = ordered_runs(df, ["o"], "k", partitions=3)
    got = runs.groupBy("run_no").agg(F.avg("v").alias("m")).orderBy("run_no").collect()
    assert [(r.run_no, r.m) for r in got] == [(1, 2.0), (2, 5.0), (3, 7.0)]


def test_runs_treat_null_keys_alike_across_partitions(spark):
    rows = [(i, None if 10 <= i < 30 else ("A" if i < 10 else "B"), i) for i in range(40)]
    df = spark.createDataFrame(rows, "o int, k string, v int")
    runs = ordered_runs(df, ["o"], "k", partitions=7).orderBy("o").collect()
    assert [r.run_no for r in runs] == [1] * 10 + [2] * 20 + [3] * 10


def test_ordered_index_is_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("x"))
    got = ordered_index(df, ["x"], partitions=5).orderBy("x").collect()
    assert [r.seq for r in got] == list(range(1000))


def test_suffix_and_exclusion(spark):
    df = spark.createDataFrame([("ZHQ-HB",), ("B",), (None,), ("",)], "c string")
    assert [r[0] for r in df.select(suffix("c", 2)).collect()] == ["HB", "B", None, ""]
    assert [r[0] for r in df.where(excluding("c", ["B", "x"])).collect()] == ["ZHQ-HB", ""]
