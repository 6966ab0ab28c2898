"""Approximate quantiles: values taken from the data, ranks within 0.01 n (at least 1)."""

import math

from pyspark.sql import functions as F

from panelscore.plans import air, panel, scorecard


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    tol = max(1, 0.01 * n)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


def test_state_reading_quantiles(spark, sf001):
    days = air.air_region_daily(spark, sf001).filter(F.col("geo_code").isNotNull() & F.col("reading").isNotNull())
    readings = {}
    for r in days.select("geo_code", "reading").collect():
        readings.setdefault(r.geo_code, []).append(float(r.reading))
    got = air.reading_quantiles(days).collect()
    assert {r.geo_code for r in got} == set(readings)
    for r in got:
        assert r.n_readings == len(readings[r.geo_code])
        assert _rank_ok(readings[r.geo_code], 0.5, r.p50)
        assert _rank_ok(readings[r.geo_code], 0.9, r.p90)


def test_factor_terciles(spark, sf001):
    p = panel.panel_frame(spark, sf001).cache()
    got = {r.factor: r for r in scorecard.quantile_cuts(p).collect()}
    for f in scorecard.PANEL_FACTORS:
        vals = [float(r[0]) for r in p.select(f.source).collect() if r[0] is not None and not math.isnan(r[0])]
        r = got[f.name]
        assert r.n == len(vals)
        assert _rank_ok(vals, 1 / 3, r.cut_1) and _rank_ok(vals, 2 / 3, r.cut_2)
