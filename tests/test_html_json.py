import datetime as dt

from pyspark.sql import functions as F

from panelscore.plans import air, trends
from panelscore.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 4, 28)


def pages(spark, rows):
    """Fetched pages for a test; every page in this file is made up for the test."""
    return spark.createDataFrame(rows, SCHEMAS["air_pages"])


def record(date, reading):
    return f"<tr><td>{date}</td><td>{reading}</td><td>Good</td><td>PM2.5</td><td>S</td><td>1</td><td>X</td><td>9</td><td></td></tr>"


def test_index_options_quotes_placeholder_and_repeats(spark):
    html = ("<select><option value=\"-1\">pick</option><option value='r1'>a</option>"
            "<OPTION value=\"r2\">b</OPTION><option value=\"r1\">again</option><option value=''>e</option>"
            "<option data-value=\"zz\">none</option></select>")
    df = pages(spark, [(1, None, "index", 200, T0, html), (2, None, "index", 200, T0, "<html><p>no menu")])
    got = sorted((r.page_id, r.region_id) for r in air.region_index(df).collect())
    assert got == [(1, "r1"), (1, "r2")]


def test_error_pages_use_first_h1_only(spark):
    err = "This request completed with errors."
    df = pages(spark, [
        (1, "a", "region", 200, T0, f"<h1> {err} </h1>"),
        (2, "b", "region", 200, T0, f"<h1>Report</h1><h1>{err}</h1>"),
        (3, "c", "region", 200, T0, "<p>no heading</p>"),
        (4, "d", "region", 200, T0, f"<h1>{err.lower()}</h1>"),
    ])
    assert [r.page_id for r in air.error_pages(df).collect()] == [1]


def test_labels(spark):
    df = pages(spark, [
        (1, "a", "region", 200, T0, "<p><strong>Area:</strong> Norvel area, ABC-QK</p>"),
        (2, "b", "region", 200, T0, "<p>no label</p>"),
        (3, "c", "region", 200, T0, "<p><strong>Area:</strong> Plain</p>"),
    ])
    got = {r.page_id: (r.label, r.geo_code) for r in air.region_labels(df).collect()}
    assert got == {1: ("Norvel area, ABC-QK", "ABC-QK"), 2: (None, None), 3: ("Plain", None)}


def test_table_records_truncated_and_wrapped(spark):
    html = ("<table><tr><th>Date</th><th>AQI</th></tr>" + record("01/02/2020", " <b> 105 </b> ")
            + "<tr><td>01/03/2020</td><td>7</td><td>Good</td></tr></table>")
    df = pages(spark, [(1, "a", "region", 200, T0, html), (2, "b", "region", 200, T0, "<table><td>broken")])
    got = air.table_records_rows(df).orderBy("page_id", "record").collect()
    assert [(r.page_id, r.record, r.obs_date, r.reading_text, r.pollutant) for r in got] == [
        (1, 0, dt.date(2020, 1, 2), "105", "PM2.5"),
        (1, 1, dt.date(2020, 1, 3), "7", None),
    ]


def test_region_daily_latest_page_repeats_and_gaps(spark):
    old = "<strong>Area:</strong> X, AAA-XX" + record("01/01/2020", "50")
    new = ("<strong>Area:</strong> X, AAA-YY" + record("01/01/2020", "10") + record("01/01/2020", "12")
           + record("01/03/2020", "0") + record("12/31/2019", "9"))
    df = pages(spark, [
        (1, "r", "region", 200, T0, old),
        (2, "r", "region", 200, T0 + dt.timedelta(days=1), new),
        (3, "r", "region", 200, T0 + dt.timedelta(days=2), "<h1>This request completed with errors.</h1>"),
    ])
    got = air.region_daily(df, dt.date(2020, 1, 1), dt.date(2020, 1, 3)).orderBy("obs_date").collect()
    assert [(r.geo_code, r.obs_date.day, r.reading, r.filled) for r in got] == [
        ("AAA-YY", 1, 12, False), ("AAA-YY", 2, None, True), ("AAA-YY", 3, None, False),
    ]
    daily = air.state_daily(air.region_daily(df, dt.date(2020, 1, 1), dt.date(2020, 1, 3)))
    assert sorted((r.obs_date.day, r.air_value_avg, r.n_readings) for r in daily.collect()) == [
        (1, 12.0, 1), (2, 0.0, 0), (3, 0.0, 0)]


def test_calendar_takes_the_later_record_of_a_day(spark):
    day = lambda n: dt.date(2020, 1, n)
    # Records are made up for the test: repeated, undated and late ones, no records at all.
    rows = [
        ("a", [(0, day(2), 5), (1, day(2), None), (2, None, 7), (3, day(9), 1)]), ("b", None), ("c", []),
        (None, [(0, day(3), 1), (1, day(1), 2), (2, day(3), 3)]),
    ]
    df = spark.createDataFrame(rows, "region_id string, recs array<struct<record: int, obs_date: date, reading: int>>")
    got = df.select("region_id", air.calendar_records(day(1), day(3)).alias("days")).collect()
    assert {r.region_id: [(d.obs_date.day, d.hit and (d.hit.record, d.hit.reading)) for d in r.days] for r in got} == {
        "a": [(1, None), (2, (1, None)), (3, None)],
        "b": [(1, None), (2, None), (3, None)],
        "c": [(1, None), (2, None), (3, None)],
        None: [(1, (1, 2)), (2, None), (3, (2, 3))],
    }


def _until_closed(text):
    """``text`` up to the parenthesis that closes the one before it."""
    opened = 1
    for i, c in enumerate(text):
        opened += (c == "(") - (c == ")")
        if not opened:
            return text[:i]
    return text


def test_no_calendar_day_searches_all_records(spark):
    df = spark.createDataFrame([], "recs array<struct<record: int, obs_date: date, reading: int>>")
    days = df.select(air.calendar_records(dt.date(2020, 1, 1), dt.date(2020, 1, 3)).alias("days"))
    per_element = days._jdf.queryExecution().analyzed().toString().split("lambdafunction(")[1:]
    assert per_element and all("recs#" not in _until_closed(text) for text in per_element)


def test_bad_and_empty_json_give_no_rows(spark):
    schema = SCHEMAS["trend_responses"]
    good = ')]}\',{"default": {"geoMapData": [{"geoCode": "A-1", "geoName": "n", "value": [1, 2, 3, 4, 5]}]}}'
    # Response bodies below are made up for the test.
    rows = [
        (1, "geo_map", "A", "2020-01-20 2020-01-21", 200, dt.datetime(2020, 1, 21), good),
        (2, "geo_map", "A", "2020-01-21 2020-01-22", 200, dt.datetime(2020, 1, 22), ')]}\',{"default": {"geoMap'),
        (3, "geo_map", "A", "2020-01-22 2020-01-23", 200, dt.datetime(2020, 1, 23), ')]}\',{"default": {"geoMapData": []}}'),
        (4, "geo_map", "A", "2020-01-23 2020-01-24", 429, dt.datetime(2020, 1, 24), "<html>slow down</html>"),
        (5, "widgets", "A", "2020-01-20 2020-01-21", 200, dt.datetime(2020, 1, 21), ')]}\'{"widgets": [{"id": "TIMESERIES", "token": "t"}]}'),
    ]
    df = spark.createDataFrame(rows, schema)
    assert [r.response_id for r in trends.geo_rows(df).collect()] == [1]
    reasons = {r.response_id: r.reason for r in trends.bad_responses(df).collect()}
    assert reasons == {2: "malformed", 3: "empty", 4: "status", 5: "empty"}
    tokens = trends.widget_tokens(df).collect()
    assert [(r.response_id, r.token, r.n_widgets) for r in tokens] == [(5, None, 1)]


def test_latest_usable_response_wins_and_first_code_kept(spark):
    schema = SCHEMAS["trend_responses"]
    # Response bodies below are made up for the test.

    def body(v1, v2):
        return (')]}\',{"default": {"geoMapData": ['
                f'{{"geoCode": "A-1", "geoName": "n", "value": [{v1}, 0, 0, 0, 0]}},'
                f'{{"geoCode": "A-1", "geoName": "n", "value": [{v2}, 0, 0, 0, 0]}}]}}}}')
    rows = [
        (1, "geo_map", "A", "2020-01-20 2020-01-21", 200, dt.datetime(2020, 1, 21), body(1, 2)),
        (2, "geo_map", "A", "2020-01-20 2020-01-21", 200, dt.datetime(2020, 2, 21), body(3, 4)),
        (3, "geo_map", "A", "2020-01-20 2020-01-21", 200, dt.datetime(2020, 3, 21), ')]}\',{"default": {"geoMapData": []}}'),
    ]
    got = trends.interest_daily(spark.createDataFrame(rows, schema), list(trends.SCORE_NAMES)).collect()
    assert [(r.geo_code, r.mask) for r in got] == [("A-1", 3)]


def test_widget_requests_of_other_shapes_still_parse(spark):
    schema = SCHEMAS["trend_responses"]
    # A made-up explore body whose first widget carries its geo as a plain string.
    body = (')]}\'{"widgets": [{"id": "TIMESERIES", "token": "a", "request": {"geo": "ZZ"}},'
            '{"id": "GEO_MAP", "token": "b", "request": {"geo": {"country": "ZZ"}, "x": [1, 2]}}]}')
    df = spark.createDataFrame([(1, "widgets", "ZZ", "2020-01-20 2020-01-21", 200, dt.datetime(2020, 1, 21), body)], schema)
    got = trends.widget_tokens(df).collect()
    assert [(r.token, r.request_geo, r.n_widgets) for r in got] == [("b", "ZZ", 2)]
    assert trends.bad_responses(df).count() == 0
