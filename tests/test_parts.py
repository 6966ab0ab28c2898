"""Partitioned tables and the stream on them, stopped at any point."""

import datetime as dt

import pytest

from panelscore.plans import trends
from panelscore.sources import parts
from panelscore.streaming import air_stream
from tests.test_hand_worked import _page


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_partitions_are_replaced_together(spark, scratch):
    schema = "v int, p string"
    frame = lambda *rows: spark.createDataFrame(list(rows), schema)
    parts.replace_parts(spark, scratch, parts.Replacement("t", frame((1, "a/b=1"), (2, "y"), (3, None)), "p"))
    assert _rows(parts.read_parts(spark, scratch, "t", schema)) == _rows(frame((1, "a/b=1"), (2, "y"), (3, None)))
    parts.replace_parts(
        spark, scratch, parts.Replacement("t", frame((5, "y")), "p", frame((0, "a/b=1"), (0, "never"))),
        parts.Replacement("other", frame((7, "z")), "p"),
    )
    assert _rows(parts.read_parts(spark, scratch, "t", schema)) == [(3, None), (5, "y")]
    assert _rows(parts.read_parts(spark, scratch, "t", schema, ["y", "gone"])) == [(5, "y")]
    assert _rows(parts.read_parts(spark, scratch, "other", schema)) == [(7, "z")]
    assert parts.read_parts(spark, scratch, "none", schema).count() == 0
    assert parts.superseded_runs(spark, scratch, "t") == []
    parts.replace_parts(spark, scratch, parts.Replacement("t", frame((6, "y")), "p"))
    assert len(parts.superseded_runs(spark, scratch, "t")) == 1


class Stop(Exception):
    pass


def _stop_at(monkeypatch, name):
    """Stop a run where it calls ``name``: before any file, between two tables, or before the commit."""

    def stopping(*args, **kwargs):
        raise Stop

    monkeypatch.setattr(parts, name, stopping)


@pytest.mark.parametrize("at", ["children", "_publish"])
def test_a_stopped_day_keeps_its_old_rows(spark, scratch, monkeypatch, at):
    day, schema = dt.date(2020, 3, 1), "geo_code string, mask int, obs_date date"
    replace = lambda mask: parts.replace_parts(
        spark, scratch, parts.Replacement("days", spark.createDataFrame([("A-B", mask, day)], schema), "obs_date"))
    replace(1)
    with monkeypatch.context() as m:
        latest = parts._latest(spark, scratch)
        m.setattr(parts, "_latest", lambda *_: latest)
        _stop_at(m, at)
        with pytest.raises(Stop):
            replace(2)
    assert [r.mask for r in trends.read_interest_table(spark, scratch, ["mask"]).collect()] == [1]
    replace(3)
    assert [r.mask for r in trends.read_interest_table(spark, scratch, ["mask"]).collect()] == [3]


def test_a_second_writer_fails(spark, scratch, monkeypatch):
    change = parts.Replacement("t", spark.createDataFrame([(1, "x")], "v int, p string"), "p")
    parts.replace_parts(spark, scratch, change)
    monkeypatch.setattr(parts, "_latest", lambda *_: (0, {}))
    with pytest.raises(RuntimeError):
        parts.replace_parts(spark, scratch, change)


@pytest.mark.parametrize("at", ["children", "_publish"])
def test_air_stream_keeps_regions_over_a_stop_inside_a_batch(spark, scratch, monkeypatch, at):
    """Two regions of one state; the second batch, which fetches one of them again, is stopped and replayed."""
    schema = air_stream.SCHEMAS["air_pages"]
    first = spark.createDataFrame([_page(1, "r1", "ZHQ-HB", 20), _page(2, "r2", "ZHQ-HB", 40)], schema)
    second = spark.createDataFrame([_page(3, "r1", "ZHQ-HB", 30)], schema)
    daily = lambda: [(r.geo_code, r.air_value_avg, r.n_regions) for r in air_stream.read_air_table(spark, scratch).where("obs_date = '2020-02-01'").collect()]
    air_stream.process_batch(spark, first, 0, scratch)
    with monkeypatch.context() as m:
        latest = parts._latest(spark, scratch)
        m.setattr(parts, "_latest", lambda *_: latest)
        _stop_at(m, at)
        with pytest.raises(Stop):
            air_stream.process_batch(spark, second, 1, scratch)
    assert daily() == [("ZHQ-HB", 30.0, 2)]
    for _ in range(2):
        air_stream.process_batch(spark, second, 1, scratch)
        assert daily() == [("ZHQ-HB", 35.0, 2)]
