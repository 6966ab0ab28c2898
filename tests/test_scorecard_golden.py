import math

import pytest
from pyspark.sql import functions as F

from panelscore.operators import scorecard as sc
from panelscore.plans.scorecard import (
    POINTS_OFFSET, POINTS_SCALE, FIXED_COEFFICIENTS, FIXED_INTERCEPT,
)

# Published goods/bads per level (levels 1-3) with the expected WOE and IV.
GOLDEN = {
    "ICU": ([(780, 390), (980, 460), (1251, 549)], [-0.0733673733, -0.0101884716, 0.0570855151], 0.0027968092),
    "trends_mask": ([(938, 417), (762, 697), (1311, 285)], [0.0441491734, -0.6773534089, 0.7595417497], 0.3426166806),
    "trends_face_mask": ([(1970, 486), (960, 698), (81, 215)], [0.6330656440, -0.4478003721, -1.7427034273], 0.4958601882),
    "trends_covid_19": ([(2564, 194), (302, 918), (145, 287)], [1.8149511052, -1.8782849271, -1.4492630272], 2.5654593693),
    "trends_coronavirus": ([(479, 371), (1155, 662), (1377, 366)], [-0.5110160190, -0.2099244868, 0.5585146115], 0.1823370915),
    "trends_sanitizer": ([(1659, 539), (527, 734), (825, 126)], [0.3577401655, -1.0978230339, 1.1125869256], 0.6477563924),
    "air_avg": ([(1474, 428), (1421, 897), (116, 74)], [0.4700973234, -0.3064542878, -0.3169894559], 0.1427305711),
}
GOLDEN_POINTS = {
    "ICU": [147.18, 147.16, 147.15],
    "trends_mask": [147.78, 137.66, 157.81],
    "trends_face_mask": [91.58, 186.48, 300.17],
    "trends_covid_19": [107.44, 188.26, 178.87],
    "trends_coronavirus": [150.86, 148.68, 143.11],
    "trends_sanitizer": [148.65, 142.59, 151.79],
    "air_avg": [145.46, 148.27, 148.31],
}
FACTORS = [sc.Factor(name, f"x_{name}", f"level_{name}", (1.5, 2.5)) for name in GOLDEN]


@pytest.fixture(scope="module")
def levelled_rows(spark):
    """Expand the published counts into one row per panel day: 4,410 rows."""
    n = 3011 + 1399
    idx = spark.range(n).withColumn("level_mr", F.when(F.col("id") < 3011, 1).otherwise(2))
    cols = {}
    for name, (cells, _, _) in GOLDEN.items():
        g_cut = [sum(c[0] for c in cells[:i + 1]) for i in range(3)]
        b_cut = [sum(c[1] for c in cells[:i + 1]) for i in range(3)]
        good_level = F.when(F.col("id") < g_cut[0], 1).when(F.col("id") < g_cut[1], 2).otherwise(3)
        bad_id = F.col("id") - 3011
        bad_level = F.when(bad_id < b_cut[0], 1).when(bad_id < b_cut[1], 2).otherwise(3)
        cols[f"level_{name}"] = F.when(F.col("level_mr") == 1, good_level).otherwise(bad_level)
    return idx.withColumns(cols)


def test_woe_and_iv_match_published_values(levelled_rows):
    woe = sc.woe_table(sc.contingency(levelled_rows, FACTORS)).collect()
    by = {(r.factor, r.level): r for r in woe}
    for name, (cells, woes, _) in GOLDEN.items():
        for lv in (1, 2, 3):
            r = by[(name, lv)]
            assert (r.goods, r.bads) == cells[lv - 1]
            assert r.woe == pytest.approx(woes[lv - 1], abs=1e-9)
    iv = {r.factor: r for r in sc.information_value(sc.iv_terms(sc.woe_table(sc.contingency(levelled_rows, FACTORS)))).collect()}
    for name, (_, _, expected) in GOLDEN.items():
        assert iv[name].iv == pytest.approx(expected, abs=1e-9)
        assert iv[name].levels_skipped == 0


def test_points_match_calculated_values(spark, levelled_rows):
    woe = sc.woe_table(sc.contingency(levelled_rows, FACTORS))
    coefs = sc.coefficient_table(spark, FIXED_COEFFICIENTS)
    pts = sc.points(woe, coefs, FIXED_INTERCEPT, POINTS_SCALE, POINTS_OFFSET).collect()
    got = {(r.factor, r.level): r.point for r in pts}
    for name, expected in GOLDEN_POINTS.items():
        assert [got[(name, lv)] for lv in (1, 2, 3)] == expected
    assert {r.characteristic_name for r in pts} >= {"ICU_Level_1", "air_avg_Level_3"}


def test_shares_sum_to_one_and_swap_negates_woe(levelled_rows):
    woe = sc.woe_table(sc.contingency(levelled_rows, FACTORS))
    sums = woe.groupBy("factor").agg(F.sum("dist_goods"), F.sum("dist_bads"), F.sum("dist_count")).collect()
    for r in sums:
        assert all(math.isclose(v, 1.0, abs_tol=1e-12) for v in r[1:])
    swapped = levelled_rows.withColumn("level_mr", 3 - F.col("level_mr"))
    woe2 = {(r.factor, r.level): r.woe for r in sc.woe_table(sc.contingency(swapped, FACTORS)).collect()}
    for r in woe.collect():
        assert woe2[(r.factor, r.level)] == pytest.approx(-r.woe, abs=1e-12)


def test_level_without_bads_gives_null_woe_and_skipped_iv(spark):
    rows = [(1, 1), (1, 1), (2, 1), (1, 2), (2, 2)]
    df = spark.createDataFrame(rows, "level_mr int, level_f int")
    f = [sc.Factor("f", "x", "level_f", (1.5, 2.5))]
    woe = {r.level: r for r in sc.woe_table(sc.contingency(df, f)).collect()}
    assert woe[1].woe is not None and woe[3].woe is None and woe[3]["count"] == 0
    iv = sc.information_value(sc.iv_terms(sc.woe_table(sc.contingency(df, f)))).first()
    assert iv.levels_skipped == 1 and iv.iv >= 0


def test_points_per_level_rejects_repeated_parameters(spark, levelled_rows):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    woe = sc.woe_table(sc.contingency(levelled_rows, FACTORS))
    params = spark.createDataFrame([("ICU", 1, 0.0, 1.0), ("ICU", 1, 0.0, 2.0)], "factor string, level int, intercept double, slope double")
    with pytest.raises((PySparkException, Py4JJavaError)):
        sc.points_per_level(woe, params, POINTS_SCALE, POINTS_OFFSET).collect()
    ok = spark.createDataFrame([("ICU", 1, FIXED_INTERCEPT, FIXED_COEFFICIENTS["ICU"])], "factor string, level int, intercept double, slope double")
    got = {r.characteristic_name: r.point for r in sc.points_per_level(woe, ok, POINTS_SCALE, POINTS_OFFSET).collect()}
    assert got["ICU_Level_1"] == 147.18 and got["ICU_Level_2"] is None


def test_smoothing_fills_empty_levels(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (1, 2), (2, 2)], "level_mr int, level_f int")
    f = [sc.Factor("f", "x", "level_f", (1.5, 2.5))]
    woe = {r.level: r.woe for r in sc.woe_table(sc.contingency(df, f), smoothing=0.5).collect()}
    assert all(v is not None for v in woe.values())
    # level 3 has no rows: smoothed, it holds 0.5 of 4.5 goods and 0.5 of 3.5 bads
    assert woe[3] == pytest.approx(math.log(3.5 / 4.5))


def test_split_base_rows_sum_to_scaled_log_odds(spark, levelled_rows):
    woe = sc.woe_table(sc.contingency(levelled_rows, FACTORS))
    coefs = sc.coefficient_table(spark, FIXED_COEFFICIENTS)
    pts = sc.points(woe, coefs, FIXED_INTERCEPT, POINTS_SCALE, POINTS_OFFSET, rounded=False, split_base=True)
    first = {r.factor: r.point for r in pts.filter("level = 1").collect()}
    woes = {r.factor: r.woe for r in woe.filter("level = 1").collect()}
    log_odds = FIXED_INTERCEPT + sum(FIXED_COEFFICIENTS[k] * woes[k] for k in FIXED_COEFFICIENTS)
    assert sum(first.values()) == pytest.approx(POINTS_SCALE * log_odds + POINTS_OFFSET)
