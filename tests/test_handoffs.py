"""Files that stages hand over: vectors, numeric CSV, panels with other column names; and cut points."""

import datetime as dt
import glob
import math
import os

import numpy as np
import pytest

from panelscore.operators.ordering import running_totals
from panelscore.operators.scorecard import Factor
from panelscore.plans import air, cuts, handoffs, level_model, models, scorecard, vectors
from panelscore.plans.panel import panel_frame


@pytest.mark.parametrize("regions", [3, 1000])
def test_vector_files_give_the_daily_table(spark, sf0001, scratch, regions):
    got = vectors.air_vectors_daily(spark, sf0001, f"{scratch}/v", regions)
    want = air.air_quality_daily(spark, sf0001).select(got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    lines = [open(f).read() for f in glob.glob(f"{scratch}/v/vectors/*/*/part-*")]
    assert len(lines) % 3 == 0 and all(x.count("\n") == 1 for x in lines)


def _triple(path, states, dates, readings, part=0):
    for name, line in (("states", states), ("dates", dates), ("readings", readings)):
        if line is not None:
            folder = f"{path}/{name}/part={part}"
            os.makedirs(folder)
            with open(f"{folder}/x.txt", "w") as fh:
                fh.write(line)


def test_triples_pair_by_position(spark, scratch):
    _triple(scratch, "A-B,a-b", "01/01/2020,01/02/2020,01/01/2020,01/02/2020", "10,0,x7,12")
    _triple(scratch, "A-B", "01/01/2020,01/02/2020", "25,n/a\n", part=1)
    got = vectors.state_means(vectors.read_triples(spark, scratch, 2)).collect()
    assert sorted((r.geo_code, r.obs_date.day, r.air_value_avg) for r in got) == [
        ("A-B", 1, 17.5), ("A-B", 2, 0.0), ("a-b", 1, 0.0), ("a-b", 2, 12.0)]


@pytest.mark.parametrize("states,dates,readings", [
    ("A,B", "01/01/2020,01/02/2020,01/01/2020", "1,2,3,4"), ("A", "01/01/2020,01/02/2020", "1,2,3"), ("A", "01/01/2020,01/02/2020", None)])
def test_unequal_vectors_fail(spark, scratch, states, dates, readings):
    _triple(scratch, "A", "01/01/2020,01/02/2020", "1,2", part=7)
    _triple(scratch, states, dates, readings)
    with pytest.raises(Exception, match="part 0"):
        vectors.read_triples(spark, scratch, 2).collect()


def test_level_model_names_and_minimum(spark, sf001, scratch):
    beta = {r.term: r.coefficient for r in level_model.level_model_from_csv(spark, sf001, f"{scratch}/csv").collect()}
    assert list(beta) == [*level_model.LEVELS, "state", "date", "intercept"]
    rows = [r for r in scorecard.levelled(panel_frame(spark, sf001)).collect() if None not in tuple(r)]
    codes, first = sorted({r.geo_code for r in rows}), min(r.obs_date for r in rows)
    days = max((r.obs_date - first).days for r in rows) + 1
    train = [r for r in rows if int(days * 0.3) <= (r.obs_date - first).days < int(days * 0.8)]
    x = np.array([[r[c] for c in level_model.LEVELS] + [codes.index(r.geo_code), (r.obs_date - first).days, 1] for r in train], float)
    y = np.array([r.level_mr == 2 for r in train], float)
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    b = np.array(list(beta.values()))
    p = 1 / (1 + np.exp(-x @ b))
    penalty = np.append(np.ones(len(b) - 1), 0)
    gradient = x.T @ (w * (p - y)) + penalty * b
    hessian = (x * (w * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
    assert gradient @ np.linalg.solve(hessian, gradient) < 1e-7


def test_panel_files_with_other_names(spark):
    """Made-up files: another column order, quotes, missing and additional columns, bad cells."""
    texts = [
        'Province_State,Date,mask,face mask,confirmed,more\r\n"Harbor, Reach",2020/1/5,3,4,5.5,x\r\n\r\n"north ""N""",2020/02/11,,x,1e2,\r\n',
        'Date,"Province_State",deaths\n2020-01-01," HARBOR REACH ",\n2020/3/1,"two\nlines",7\n2020/3/1,"two\nlines",7\n',
        "", None, "Date,mask",
    ]
    places = [("C-HB", "Harbor Reach"), ("C-N1", 'North "N"'), ("C-T1", "Twice"), ("C-T2", "twice "), ("C-X", None)]
    got = handoffs.panel_rows(
        spark.createDataFrame([(t, 1) for t in texts], "content string, mask int"), spark.createDataFrame(places, "geo_code string, state_name string")
    )
    rows = sorted(((r.geo_code, r.state_name, r.obs_date, r.confirmed, r.deaths, r.mask, r.face_mask, r.latitude) for r in got.collect()), key=str)
    day = dt.date
    assert rows == sorted([
        (None, "Harbor, Reach", day(2020, 1, 5), 5.5, None, 3, 4, None),
        ("C-N1", 'north "N"', day(2020, 2, 11), 100.0, None, None, None, None),
        ("C-HB", " HARBOR REACH ", None, None, None, None, None, None),
        (None, "two\nlines", day(2020, 3, 1), None, 7.0, None, None, None),
        (None, "two\nlines", day(2020, 3, 1), None, 7.0, None, None, None),
    ], key=str)


def test_running_totals_over_partitions(spark):
    rows = [(g, i * 0.5, i % 4) for g in "ab" for i in range(40)]
    got = running_totals(spark.createDataFrame(rows, "g string, x double, v long"), "g", "x", ["v"], 7).collect()
    assert len(got) == 80 and all(r.v_upto == sum(v for g, x, v in rows if g == r.g and x <= r.x) for r in got)


def _plain_cuts(rows):
    """Best pair by trying all, from (value, level) rows."""
    xs = sorted(x for x, _ in rows)
    ranks = {math.ceil(len(xs) * k / of) if of == 3 else -(-len(xs) * k // of) for k, of in cuts.SHARES}
    candidates = sorted({xs[r - 1] for r in ranks})
    total = {c: sum(m == c for _, m in rows) for c in (1, 2)}
    best = None
    for a in candidates:
        for b in candidates:
            if a < b:
                iv = 0
                for inside in (lambda x: x <= a, lambda x: a < x <= b, lambda x: x > b):
                    g, bad = (sum(inside(x) and m == c for x, m in rows) / total[c] if total[c] else 0 for c in (1, 2))
                    if g and bad:
                        iv += (g - bad) * math.log(g / bad)
                if best is None or iv > best[2] + 1e-9:
                    best = (a, b, iv)
    return best


def test_best_cuts(spark):
    rng = np.random.default_rng(3)
    rows = [(float(x), float(rng.integers(0, 4)), 5.0, int(1 + (rng.random() < (0.8 if 3 < x < 7 else 0.2)))) for x in rng.normal(4, 3, 211).round(1)]
    rows += [(None, float("nan"), None, 1), (99.0, 1.0, 2.0, None)]
    factors = [Factor(n, n, f"level_{n}", (0.0, 1.0)) for n in "abcd"]
    df = spark.createDataFrame([(*r[:3], None, r[3]) for r in rows], "a double, b double, c double, d double, level_mr int")
    got = {r.factor: r for r in cuts.best_cuts(df, factors).collect()}
    for i, name in enumerate("ab"):
        want = _plain_cuts([(r[i], r[3]) for r in rows if r[i] is not None and r[i] == r[i] and r[3]])
        assert (got[name].cut_1, got[name].cut_2) == want[:2] and abs(got[name].iv - want[2]) < 1e-9 and got[name].n == 211
    assert tuple(got["c"])[1:] == (211, None, None, None) and tuple(got["d"])[1:] == (0, None, None, None)
