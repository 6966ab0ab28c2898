"""Plan shape: native expressions only, filters and columns pushed to the scans, and
one scan of the levelled panel for all factors."""

from panelscore.operators import scorecard as sc
from panelscore.plans import air, events, panel, scorecard


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def test_panel_and_woe_plans_have_no_python(spark, sf0001):
    for df in (panel.panel_frame(spark, sf0001), scorecard.woe_from_levels(scorecard.levelled(panel.panel_frame(spark, sf0001)))):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_page_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(air.error_pages(air.read_table(spark, sf0001, "air_pages")))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,region)]" in plan
    assert "ReadSchema: struct<page_id:bigint,region_id:string,kind:string,fetched_at:timestamp,html:string>" in plan


def test_event_scan_reads_only_used_columns(spark, sf0001):
    plan = _plan(events.nation_day_panel(events.read_table(spark, sf0001, "events"), events.read_table(spark, sf0001, "customer")))
    assert "props" not in plan and "c_acctbal" not in plan


def test_one_aggregate_counts_all_factors(spark):
    rows = [(1, 1, 2, 3), (2, 2, 1, 1)]
    df = spark.createDataFrame(rows, "level_mr int, level_a int, level_b int, level_c int")
    factors = [sc.Factor(n, n, f"level_{n}", (1.5, 2.5)) for n in "abc"]
    plan = _plan(sc.contingency(df, factors))
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") <= 2
    assert plan.count("Generate inline") == 1


def test_panel_reads_sources_once_and_shuffles_no_wide_rows(spark, sf0001):
    """The wide series are read once more for the few rows whose uid repeats, and once for the uids alone."""
    import collections
    import re

    df = panel.panel_frame(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    scans = collections.Counter(re.findall(r"InMemoryFileIndex\(1 paths\)\[file:[^\]]*/(\w+)\.parquet", plan))
    series = scans.pop("case_series_wide")
    assert scans == {"county_capacity": 1, "provinces": 1, "trend_responses": 1, "air_pages": 1} and series <= 5
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReadSchema: struct<uid:bigint>" in final


def test_wide_rows_are_summed_before_any_exchange(spark, sf001):
    """Of the exchanges below the state totals, only that of the repeated rows carries single series."""
    df = panel.state_cases(panel.read_table(spark, sf001, "case_series_wide"))
    df.write.format("noop").mode("overwrite").save()
    final = _plan(df).split("Initial Plan")[0]
    exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning(uid" in line and "d_2020_01_22" in line]
    assert len(exchanges) <= 1 and "LeftAnti" in final and "BroadcastHashJoin" in final


def test_generator_of_days_does_not_gather_the_wide_row(spark, sf0001):
    """With some ninety columns in the generator, the method that makes the long rows is too long to be compiled well."""
    long = panel.county_long(panel.read_table(spark, sf0001, "case_series_wide"))
    plan = long._jdf.queryExecution().optimizedPlan().toString()
    generators = [line for line in plan.splitlines() if "Generate " in line]
    assert len(generators) == 1 and "d_2020_01_22" not in generators[0]
