import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.plans import air, merge, trends
from panelscore.streaming import air_stream, interest_stream


def _split_into_files(src: str, dest: str, parts: int, order) -> list[str]:
    """Cut a parquet table into ``parts`` files and return their paths in arrival order."""
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in order:
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_air_stream_restarts_to_batch_result(spark, sf0001, scratch):
    staged, arrive = f"{scratch}/staged", f"{scratch}/arrive"
    os.makedirs(staged)
    os.makedirs(arrive)
    files = _split_into_files(f"{sf0001}/air_pages.parquet", staged, 4, [3, 1, 0, 2])
    work = f"{scratch}/work"
    for p in files[:2]:
        os.rename(p, f"{arrive}/{os.path.basename(p)}")
    air_stream.run_air_stream(spark, arrive, work, max_files_per_trigger=1)
    for p in files[2:]:
        os.rename(p, f"{arrive}/{os.path.basename(p)}")
    got = air_stream.run_air_stream(spark, arrive, work, max_files_per_trigger=1)
    want = air.state_daily(air.air_region_daily(spark, sf0001))
    cols = air_stream.OUTPUT_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


def test_interest_stream_restarts_to_batch_result(spark, sf0001, scratch):
    staged, arrive = f"{scratch}/staged", f"{scratch}/arrive"
    os.makedirs(staged)
    os.makedirs(arrive)
    files = _split_into_files(f"{sf0001}/trend_responses.parquet", staged, 5, [4, 2, 0, 3, 1])
    names = list(trends.SCORE_NAMES)
    work = f"{scratch}/work"
    for p in files[:3]:
        os.rename(p, f"{arrive}/{os.path.basename(p)}")
    interest_stream.run_interest_stream(spark, arrive, names, work, max_files_per_trigger=2)
    for p in files[3:]:
        os.rename(p, f"{arrive}/{os.path.basename(p)}")
    got = interest_stream.run_interest_stream(spark, arrive, names, work, max_files_per_trigger=2)
    want = trends.search_interest_daily(spark, sf0001, out=f"{scratch}/batch")
    cols = ["geo_code", "obs_date", *names]
    assert _rows(got, cols) == _rows(want, cols)


def test_day_partitions_rerun_in_any_order(spark, sf0001, scratch):
    table = f"{scratch}/interest"
    days = [dt.date(2020, 1, 20) + dt.timedelta(i) for i in range(93)]
    trends.append_interest_days(spark, sf0001, table, days[50:])
    trends.append_interest_days(spark, sf0001, table, days[:60])
    trends.append_interest_days(spark, sf0001, table, days[40:45])
    names = list(trends.SCORE_NAMES)
    got = trends.read_interest_table(spark, table, names)
    want = trends.search_interest_daily(spark, sf0001, out=f"{scratch}/batch")
    cols = ["geo_code", "obs_date", *names]
    assert _rows(got, cols) == _rows(want, cols)


def test_merge_versions(spark, scratch):
    table = f"{scratch}/merged"
    schema = "k int, d date, v double"
    first = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1.0), (2, dt.date(2020, 1, 1), None)], schema)
    merge.merge_into(spark, first, table, ["k", "d"])
    second = spark.createDataFrame([(2, dt.date(2020, 1, 1), 5.0), (3, dt.date(2020, 1, 2), 3.0)], schema)
    got = merge.merge_into(spark, second, table, ["k", "d"])
    assert _rows(got, ["k", "v"]) == [(2, 5.0), (3, 3.0)]
    os.makedirs(f"{table}/v=9")  # a stopped run: a version folder without its commit marker
    assert merge.committed_versions(spark, table) == [1, 2]
    dup = spark.createDataFrame([(4, dt.date(2020, 1, 1), 1.0), (4, dt.date(2020, 1, 1), 2.0)], schema)
    with pytest.raises(Exception):
        merge.merge_into(spark, dup, table, ["k", "d"])
    assert merge.committed_versions(spark, table) == [1, 2]


def test_panel_merge_over_growing_inputs(spark, sf0001, scratch):
    from panelscore.plans import panel

    partial = f"{scratch}/partial"
    os.makedirs(partial)
    for name in os.listdir(sf0001):
        table = pq.read_table(f"{sf0001}/{name}")
        if name in ("trend_responses.parquet", "air_pages.parquet"):
            table = table.slice(0, table.num_rows * 2 // 3)  # later responses and pages not yet collected
        pq.write_table(table, f"{partial}/{name}")
    target = f"{scratch}/merged_panel"
    first = merge.panel_daily_merge(spark, partial, target)
    assert first.count() > 0
    final = merge.panel_daily_merge(spark, sf0001, target)
    want = panel.panel_frame(spark, sf0001).select(*panel.PANEL_COLUMNS)
    cols = ["geo_code", "obs_date", "confirmed", "mortality_rate", "mask", "air_value_avg"]
    assert _rows(final, cols) == _rows(want, cols)
    assert final.groupBy("geo_code", "obs_date").count().filter("count > 1").count() == 0
    assert merge.committed_versions(spark, target) == [1, 2]


def test_air_stream_drops_a_state_whose_regions_moved(spark, scratch):
    import datetime as dt

    from panelscore.sources.tables import SCHEMAS

    def page(pid, code, day, when):
        # A made-up report page for the test.
        html = (f"<strong>Area:</strong> X, {code}<table><tr><td>01/0{day}/2020</td><td>20</td>"
                "<td>Good</td><td>O3</td><td>S</td><td>1</td><td>X</td><td>9</td><td></td></tr></table>")
        return (pid, "r1", "region", 200, dt.datetime(2020, 4, 28) + dt.timedelta(hours=when), html)

    src = f"{scratch}/src"
    spark.createDataFrame([page(1, "AAA-XX", 2, 0)], SCHEMAS["air_pages"]).write.parquet(f"{src}/a")
    work = f"{scratch}/work"
    air_stream.run_air_stream(spark, f"{src}/*", work)
    spark.createDataFrame([page(2, "AAA-YY", 3, 1)], SCHEMAS["air_pages"]).write.parquet(f"{src}/b")
    got = air_stream.run_air_stream(spark, f"{src}/*", work)
    assert {r.geo_code for r in got.collect()} == {"AAA-YY"}


def test_quarantine_writes_refuse_existing_folders(spark, sf0001, scratch):
    from panelscore.sources.tables import read_table

    got = trends.trend_bad_responses(spark, sf0001, out=f"{scratch}/bad")
    want = trends.bad_responses(read_table(spark, sf0001, "trend_responses"))
    assert _rows(got, ["response_id", "reason"]) == _rows(want, ["response_id", "reason"])
    with pytest.raises(Exception):
        trends.trend_bad_responses(spark, sf0001, out=f"{scratch}/bad")
    pages = air.air_error_pages(spark, sf0001, out=f"{scratch}/err")
    assert _rows(pages, ["page_id"]) == _rows(air.error_pages(read_table(spark, sf0001, "air_pages")), ["page_id"])
    with pytest.raises(Exception):
        air.air_error_pages(spark, sf0001, out=f"{scratch}/err")
