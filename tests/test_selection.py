"""Factor subsets, score bands, left-out states, weekly incidence and leads, against plain restatements."""

import datetime as dt
import math

import numpy as np
import pytest

from panelscore.plans import  panel, scorecard, selection, stability
from panelscore.sources.tables import read_table


@pytest.fixture(scope="module")
def levels(spark, sf001):
    from panelscore.session import materialize

    return materialize(scorecard.levelled(panel.panel_frame(spark, sf001)))


def test_all_subsets(spark, sf001, levels):
    got = {r.factors: r for r in selection.subset_separation(levels).collect()}
    assert len(got) == 127 and all(r.n_factors == len(r.factors.split(",")) for r in got.values())
    names = [f.name for f in scorecard.PANEL_FACTORS]
    fitted = next(r for r in stability.validate(levels).collect() if r.scorecard == "fitted")
    assert got[",".join(names)].auc == pytest.approx(fitted.auc, abs=2e-3)
    # One factor: higher fitted odds belong to the levels with more training bads, so count pairs by weight.
    woe = {(r.factor, r.level): r.woe for r in scorecard.woe_from_levels(stability.split_levels(levels)[0]).collect()}
    rows = [r for r in levels.collect() if r.level_mr and all(woe.get((f.name, r[f.level_column])) is not None for f in scorecard.PANEL_FACTORS)]
    for f in scorecard.PANEL_FACTORS[:3]:
        split = {c: [-woe[f.name, r[f.level_column]] for r in rows if r.obs_date >= scorecard.TRAIN_END and r.level_mr == c] for c in (1, 2)}
        wins = sum((b > g) + (b == g) / 2 for b in split[2] for g in split[1])
        share = wins / (len(split[1]) * len(split[2]))
        assert min(abs(got[f.name].auc - share), abs(got[f.name].auc - 1 + share)) < 1e-9
    empty = selection.subset_separation(levels.limit(0)).collect()
    assert len(empty) == 127 and all(r.auc is None for r in empty)


def test_bands(spark):
    scores = [1.0] * 3 + [2.0] + [3.0] * 2 + [4.0, 5.0, 6.0, 7.0, None]
    rows = [(1 + i % 2, s) for i, s in enumerate(scores)]
    got = {r.band: tuple(r)[1:] for r in selection.cutoff_bands(spark.createDataFrame(rows, "level_mr int, score double")).collect()}
    assert sorted(got) == [3, 4, 6, 7, 8, 9, 10]
    assert got[3] == (1.0, 1.0, 2, 1, pytest.approx(1 / 3), 0.4, 0.2) and got[10] == (7.0, 7.0, 0, 1, 1.0, 1.0, 1.0)


def test_states_left_out(spark, sf001):
    frame = panel.panel_frame(spark, sf001)
    some = selection.points_without(frame, [" harbor REACH", None, "nowhere"]).collect()
    without = {(r.factor, r.level): r["count"] for r in scorecard.woe_from_levels(scorecard.levelled(frame.where("state_name <> 'Harbor Reach'"))).collect()}
    assert len(some) == 21 and all(r["count"] == without[r.factor, r.level] for r in some) and any(r["count"] < r.count_all for r in some)
    assert all((r["count"], r.point) == (r.count_all, r.point_all) for r in selection.points_without(frame, [None, "nowhere"]).collect())
