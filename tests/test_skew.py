"""Hot keys: one user holding a third of all events, one series copied many times."""

import datetime as dt
import random

import pandas as pd
import pytest

from panelscore.plans import events, panel
from panelscore.sources.tables import SCHEMAS

TYPES = ["click", "view", "purchase", "error", "signup", None]


@pytest.fixture(scope="module")
def skewed(spark):
    # Made up for the test: 3,000 events, user 1 holding a third of them.
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rnd.randint(2, 60)
        ts = None if i % 97 == 0 else dt.datetime(2024, 1, 1 + rnd.randint(0, 9), rnd.randint(0, 23))
        value = None if i % 11 == 0 else round(rnd.uniform(0, 100), 2)
        rows.append((i, ts, user, rnd.choice(TYPES), value, None))
    ev = spark.createDataFrame(rows, SCHEMAS["events"])
    cust = spark.createDataFrame(
        [(u, f"c{u}", None if u == 7 else u % 4, 0.0, "x") for u in range(1, 61)], SCHEMAS["customer"]
    )
    return ev, cust, pd.DataFrame(rows, columns=[f.name for f in SCHEMAS["events"].fields])


def test_nation_day_panel_matches_brute_force(skewed):
    ev, cust, pdf = skewed
    got = {(r.c_nationkey, r.day): r for r in events.nation_day_panel(ev, cust).collect()}
    nations = {u: (None if u == 7 else u % 4) for u in range(1, 61)}
    pdf = pdf[pdf.ts.notna()].copy()
    pdf["nation"] = pdf.user_id.map(nations)
    pdf = pdf[pdf.nation.notna()]
    pdf["day"] = pd.to_datetime(pdf.ts).dt.date
    for (nation, day), g in pdf.groupby(["nation", "day"]):
        r = got[(int(nation), day)]
        assert r.share_click == pytest.approx((g.event_type == "click").sum() / len(g))
        assert r.share_error == pytest.approx((g.event_type == "error").sum() / len(g))
        assert float(r.mean_value) == pytest.approx(g.value.dropna().mean())
    assert len(got) == pdf.groupby(["nation", "day"]).ngroups


def test_events_are_reduced_before_the_join(skewed):
    ev, cust, _ = skewed
    plan = events.nation_day_panel(ev, cust)._jdf.queryExecution().executedPlan().toString()
    join_at = min(i for i in (plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin")) if i >= 0)
    assert "HashAggregate" in plan[join_at:]  # the per-(user, day) partial aggregate sits below the join


def test_many_copies_of_one_series_count_once(spark, sf0001):
    series = spark.read.schema(SCHEMAS["case_series_wide"]).parquet(f"{sf0001}/case_series_wide.parquet")
    one = series.limit(1)
    copies = series
    for _ in range(6):
        copies = copies.unionByName(one)
    base = {(r.state_key, r.obs_date): (r.confirmed, r.n_series) for r in panel.state_cases(series).collect()}
    got = {(r.state_key, r.obs_date): (r.confirmed, r.n_series) for r in panel.state_cases(copies).collect()}
    assert got == base
