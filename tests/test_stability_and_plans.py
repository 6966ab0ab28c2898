"""Small cases with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from panelscore.plans import requests, stability


def test_separation(spark):
    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 2.0), ("a", 2, 3.0), ("a", 2, None), ("b", 1, 1.0)]
    got = {r.scorecard: r for r in stability.separation(spark.createDataFrame(rows, "scorecard string, level_mr int, score double")).collect()}
    assert (got["a"].n_test, got["a"].goods, got["a"].bads) == (5, 2, 2)
    assert got["a"].auc == pytest.approx(3.5 / 4) and got["a"].ks == pytest.approx(0.5)
    assert got["b"].auc is None and got["b"].ks is None


def test_validation_has_a_row_per_scorecard(spark, sf001):
    got = {r.scorecard: r for r in stability.scorecard_validation(spark, sf001).collect()}
    assert set(got) == {"fixed", "fitted"}
    assert all(r.goods + r.bads <= r.n_test and 0 <= r.auc <= 1 and 0 <= r.ks <= 1 for r in got.values())


def test_open_requests(spark, sf001, scratch):
    terms = spark.createDataFrame([(1, "Face Mask"), (0, " mask "), (2, " mask ")], "position int, term string")
    requests.write_keywords(terms, f"{scratch}/k")
    assert requests.read_keywords(spark, f"{scratch}/k") == [" mask ", "Face Mask", " mask "]
    plan = requests.trend_request_plan(spark, sf001)
    first = plan.orderBy("geo", "window_start").first()
    after = first.window_start + dt.timedelta(days=1)
    assert first.time_window == f"{first.window_start} {after}"
    assert [i.keyword for i in first.comparison_item] == ["mask", "face mask", "covid 19", "coronavirus", "sanitizer"]
    assert {(i.time, i.geo) for i in first.comparison_item} == {(first.time_window, first.geo)}
