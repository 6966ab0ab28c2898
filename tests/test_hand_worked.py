"""Small cases with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscore.operators import metrics, modeling
from panelscore.plans import events, merge, models, panel, trends
from panelscore.sources import jsonbody, parts
from panelscore.streaming import air_stream


@pytest.mark.parametrize("body,ok", [
    ('{"default":{"geoMapData":[]}}', True), ('{"default":{"geoMapData":[{"value":[1.5]}]}}', True), ("{}", True), ("5", True),
    ('{"default":{}} x', False), ("{'default':{}}", False), ('{"default":', False), ("", False), ("{},{}", False),
])
def test_json_validity(spark, body, ok):
    df = spark.createDataFrame([("12345" + body,)], "body string")
    parsed = jsonbody.parse_prefixed("body", jsonbody.GEO_MAP_SCHEMA, 5)
    assert df.select(jsonbody.is_parsed(parsed)).first()[0] == ok


def test_r_squared_of_a_constant_target_is_null(spark):
    rows = spark.createDataFrame([(i, 0.199) for i in range(50)], "row_id long, mortality_rate double")
    preds = rows.select("row_id", F.lit(0.2).alias("predicted"))
    assert metrics.r_squared(rows, preds).first().r_squared is None
    rows = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "row_id long, mortality_rate double")
    preds = rows.select("row_id", F.lit(2.5).alias("predicted"))
    assert metrics.r_squared(rows, preds).first().r_squared == pytest.approx(1 - 2.75 / 2)


def test_weights_with_one_class(spark):
    df = spark.createDataFrame([(1,), (1,)], "label int")
    assert [r.weight for r in modeling.balanced_weights(df).collect()] == [0.5, 0.5]


def test_nan_features_are_kept(spark):
    cols = ["mortality_rate", *models.BASE_FEATURES]
    schema = "row_id long, geo_code string, obs_date date, " + ", ".join(f"{c} double" for c in cols)
    row = lambda i, x: (i, "A", dt.date(2020, 1, i), 0.1, x, *[1.0] * (len(cols) - 2))
    df = spark.createDataFrame([row(1, float("nan")), row(2, None), row(3, 1.0)], schema)
    assert sorted(r.row_id for r in models.features_from_rows(df).collect()) == [1, 3]


def test_event_mean_just_above_a_cut(spark):
    n = 60_000
    rows = spark.range(n).select(
        F.lit(dt.datetime(2020, 1, 1)).alias("ts"), F.lit(1).alias("user_id"), F.lit("view").alias("event_type"),
        F.when(F.col("id") == 0, 45.01).otherwise(45.0).alias("value"),
    )
    customers = spark.createDataFrame([(1, 7)], "c_custkey long, c_nationkey int")
    got = events.error_woe(events.nation_day_panel(rows, customers))
    assert [(r.level, r.goods) for r in got.where("factor = 'value' and goods > 0").collect()] == [(2, 1)]


def test_day_without_rows_is_emptied(spark, scratch):
    day = dt.date(2020, 3, 1)
    old = spark.createDataFrame([("A-B", 1, day), ("A-C", 2, dt.date(2020, 3, 2))], "geo_code string, mask int, obs_date date")
    parts.replace_parts(spark, scratch, parts.Replacement("days", old, "obs_date", old))
    parts.replace_parts(spark, scratch, parts.Replacement("days", old.limit(0), "obs_date", old.where("geo_code = 'A-B'")))
    assert [r.geo_code for r in trends.read_interest_table(spark, scratch, ["mask"]).collect()] == ["A-C"]


def _page(page_id, region, state, reading):
    cells = "".join(f"<td>{c}</td>" for c in ("02/01/2020", reading, "c", "p", "s", "i", "o", "h", "n"))
    at = dt.datetime(2020, 2, page_id)
    return (page_id, region, "region", 200, at, f"<strong>Area:</strong> Bay, {state}<table><tr>{cells}</tr></table>")


def test_air_stream_follows_a_region_to_another_state(spark, scratch):
    schema = air_stream.SCHEMAS["air_pages"]
    first = spark.createDataFrame([_page(1, "r1", "ZHQ-HB", 20), _page(2, "r2", "ZHQ-HB", 40)], schema)
    second = spark.createDataFrame([_page(3, "r1", "ZHQ-NC", 20), _page(4, "r2", "ZHQ-NC", 60)], schema)
    for i, batch in enumerate((first, second, second)):
        air_stream.process_batch(spark, batch, i, scratch)
    rows = air_stream.read_air_table(spark, scratch).where("obs_date = '2020-02-01'").collect()
    assert [(r.geo_code, r.air_value_avg, r.n_regions) for r in rows] == [("ZHQ-NC", 40.0, 2)]


def test_power_svm_is_at_the_minimum(spark, sf001):
    beta = {r.term: r.coefficient for r in models.polynomial_svm(spark, sf001).collect()}
    w = np.array([beta[n] for n in (*models.POWER_FEATURES, "intercept")])
    feats = models.with_power_features(models._features(spark, sf001))
    rows = modeling.balanced_weights(modeling.time_split(feats).where("split = 'train'")).select("features", "label", "weight").collect()
    x = np.column_stack([np.array([r.features for r in rows]), np.ones(len(rows))])
    y, c = np.array([2.0 * r.label - 1 for r in rows]), np.array([r.weight for r in rows])
    slack = np.maximum(0, 1 - y * (x @ w))
    gradient = w - 20 * x.T @ (c * y * slack)
    on = slack > 0
    hessian = np.eye(len(w)) + 20 * (x[on] * c[on, None]).T @ x[on]
    objective = 0.5 * w @ w + 10 * (c * slack**2).sum()
    assert gradient @ np.linalg.lstsq(hessian, gradient, rcond=None)[0] < 1e-6 * objective
    with pytest.raises(ValueError):
        models.polynomial_svm(spark, sf001, 0)


def test_a_rerun_replaces_the_result_table(spark, scratch):
    """Reading the folder gives the last result alone; the earlier one is set aside, not deleted."""
    for value in (1, 2, 3):
        got = merge.write_version(spark.createDataFrame([(value,)], "x int"), f"{scratch}/t")
        assert [r.x for r in got.collect()] == [r.x for r in spark.read.parquet(f"{scratch}/t").collect()] == [value]
    assert merge.committed_versions(spark, f"{scratch}/t") == [3]
    assert [r.x for r in spark.read.parquet(f"{scratch}/t/_former/v=1").collect()] == [1]


def test_county_series_keep_null_cells_and_null_ids(spark):
    schema = "uid long, fips string, province_state string, measure string, d_2020_01_23 double, d_2020_01_22 double"
    rows = [(1, "1", " X ", "deaths", 4.0, None), (1, "1", " X ", "deaths", 4.0, None), (2, None, "Y", None, None, None), (None, "3", "Z", "deaths", 1.0, 2.0)]
    got = panel.county_long(spark.createDataFrame(rows, schema))
    assert got.columns == ["uid", "fips", "province_state", "measure", "obs_date", "value"]
    first, second = dt.date(2020, 1, 22), dt.date(2020, 1, 23)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "1", " X ", "deaths", first, None), (1, "1", " X ", "deaths", second, 4.0),
        (2, None, "Y", None, first, None), (2, None, "Y", None, second, None),
        (None, "3", "Z", "deaths", first, 2.0), (None, "3", "Z", "deaths", second, 1.0),
    ], key=str)
    assert panel.county_long(spark.createDataFrame([], schema)).count() == 0
