"""Panel jobs: wide county series and dimensions to one row per state and day.

Plan shape, per source: one scan, one de-duplication aggregate on the series id (exact
copies are dropped map-side first), one aggregate per state. Wide series are summed per
state while still wide, so the shuffle carries one wide row per state and map task; the
unpivot to days happens after that, on the small aggregate. The state-day sources are
then joined on typed keys (state key, then geo code and date); join strategies are left
to adaptive execution, and only the bounded geographic lookup is broadcast explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscore.functions.columns import guarded_rate, ratio, state_key
from panelscore.operators.reshape import (
    daily_sums_wide,
    drop_copies,
    drop_exact_copies,
    melt_dates,
    wide_day_columns,
)
from panelscore.plans import air, trends
from panelscore.session import fresh_output, materialize
from panelscore.sources.files import read_csv, write_csv
from panelscore.sources.tables import CASE_SERIES_DAYS, read_table

MEASURES = ("confirmed", "deaths")
VENUES = ("grocery", "hospital")
SCORE_NAMES = trends.SCORE_NAMES

PANEL_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("geo_code", T.StringType()), ("state_name", T.StringType()), ("obs_date", T.DateType()),
        ("confirmed", T.DoubleType()), ("deaths", T.DoubleType()), ("icu_beds", T.DoubleType()),
        ("total_population", T.DoubleType()), ("population_60_plus", T.DoubleType()),
        ("latitude", T.DoubleType()), ("mortality_rate", T.DoubleType()),
        ("residents_60_per_icu_bed", T.DoubleType()),
        *[(s, T.IntegerType()) for s in SCORE_NAMES],
        ("air_value_avg", T.DoubleType()),
    ]
])
PANEL_COLUMNS = [f.name for f in PANEL_SCHEMA.fields]


# --------------------------------------------------------------------------- operators


def state_rows(provinces: DataFrame) -> DataFrame:
    """State rows of the geographic lookup, with their matching key."""
    return provinces.filter(F.col("state_name").isNotNull()).select(
        "geo_code", "state_name", "state_latitude", state_key("state_name").alias("state_key")
    )


def county_long(series: DataFrame) -> DataFrame:
    """One row per distinct series id and day column (NULL cells kept)."""
    unique = drop_copies(series, "uid")
    return melt_dates(unique, ["uid", "fips", "province_state", "measure"])


def state_cases(series: DataFrame) -> DataFrame:
    """State totals per day of confirmed cases and deaths, for states with both.

    Series are summed per (state, measure) while wide, with their count, and
    the measure test happens after the unpivot, on the small aggregate."""
    days = wide_day_columns(series)
    unique = drop_copies(series, "uid").withColumn("state_key", state_key("province_state"))
    per_measure = unique.groupBy("state_key", "measure").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(name).alias(name) for name, _ in days]
    )
    long = melt_dates(per_measure, ["state_key", "measure", "n"], days)
    both = long.groupBy("state_key", "obs_date").agg(
        F.sum(F.when(F.col("measure") == "confirmed", F.col("value"))).alias("confirmed"),
        F.sum(F.when(F.col("measure") == "deaths", F.col("value"))).alias("deaths"),
        F.count_if(F.col("measure") == "confirmed").alias("_c"),
        F.count_if(F.col("measure") == "deaths").alias("_d"),
        F.sum("n").alias("n_series"),
    ).filter((F.col("_c") > 0) & (F.col("_d") > 0))
    return both.select("state_key", "obs_date", "confirmed", "deaths", "n_series")


def capacity_totals(capacity: DataFrame) -> DataFrame:
    """Beds, population and population aged 60+ per state, each county once."""
    unique = drop_exact_copies(capacity)
    return unique.groupBy(state_key("state_name").alias("state_key")).agg(
        F.count(F.lit(1)).alias("n_counties"),
        F.sum("icu_beds").alias("icu_beds"),
        F.sum("total_population").alias("total_population"),
        F.sum("population_60_plus").alias("population_60_plus"),
    )


def county_lookup(capacity: DataFrame, provinces: DataFrame) -> DataFrame:
    """County code to state code and the lookup's state name, with a name check."""
    counties = drop_exact_copies(capacity.select("fips", "state_name", "geo_code"))
    states = (
        state_rows(provinces).select("geo_code", F.col("state_name").alias("lookup_name"))
    )
    joined = counties.join(states, "geo_code", "left")
    return joined.select(
        "fips",
        "geo_code",
        F.col("lookup_name").alias("state_name"),
        F.when(
            F.col("lookup_name").isNotNull(),
            state_key("state_name") == state_key("lookup_name"),
        ).alias("name_matches"),
    )


def state_visits(visits: DataFrame, capacity: DataFrame) -> DataFrame:
    """Grocery and hospital visit totals side by side per state and day, for states with both.

    Series are summed per county before the county-to-state join, both venues side by side, so
    the join sees one row per county however many series a county has."""
    days = wide_day_columns(visits)
    codes = drop_exact_copies(capacity.select("fips", "geo_code")).filter(
        F.col("geo_code").isNotNull()
    )
    unique = drop_copies(visits.filter(F.col("venue").isin(*VENUES)), "uid")
    sums = [f"{venue}_{name}" for venue in VENUES for name, _ in days]
    per_county = unique.groupBy("fips").agg(
        *[F.count_if(F.col("venue") == venue).alias(f"n_{venue}") for venue in VENUES],
        *[F.sum(F.when(F.col("venue") == venue, F.col(name))).alias(f"{venue}_{name}") for venue in VENUES for name, _ in days],
    )
    per_state = per_county.join(codes, "fips").groupBy("geo_code").agg(
        F.count(F.lit(1)).alias("n_counties"), *[F.sum(c).alias(c) for c in [f"n_{v}" for v in VENUES] + sums]
    )
    side = F.inline(F.array(*[
        F.struct(F.lit(day).alias("obs_date"), *[F.col(f"{venue}_{name}").alias(venue) for venue in VENUES]) for name, day in days
    ]))
    return per_state.where(" and ".join(f"n_{v} > 0" for v in VENUES)).select("geo_code", "n_counties", side).select(
        "geo_code", "obs_date", *VENUES, "n_counties"
    )


def assemble_panel(
    cases: DataFrame,
    capacity: DataFrame,
    states: DataFrame,
    interest: DataFrame,
    air_daily: DataFrame,
    start: dt.date = CASE_SERIES_DAYS[0],
    end: dt.date = CASE_SERIES_DAYS[1],
) -> DataFrame:
    """Inner-join the state-day sources into the panel and derive the two rates."""
    joined = (
        cases.filter(F.col("obs_date").between(F.lit(start), F.lit(end)))
        .join(capacity.drop("n_counties"), "state_key")
        .join(states, "state_key")
        .join(interest, ["geo_code", "obs_date"])
        .join(air_daily.select("geo_code", "obs_date", "air_value_avg"), ["geo_code", "obs_date"])
    )
    return joined.select(
        "geo_code",
        "state_name",
        "obs_date",
        "confirmed",
        "deaths",
        "icu_beds",
        "total_population",
        "population_60_plus",
        F.col("state_latitude").alias("latitude"),
        guarded_rate("deaths", "confirmed").alias("mortality_rate"),
        ratio("population_60_plus", "icu_beds").alias("residents_60_per_icu_bed"),
        *SCORE_NAMES,
        "air_value_avg",
    )


# -------------------------------------------------------------------------- sources


class PanelSources:
    """The state-day inputs of the panel, built once per job from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.provinces = read_table(spark, source_dir, "provinces")
        self.series = read_table(spark, source_dir, "case_series_wide")
        self.capacity_raw = read_table(spark, source_dir, "county_capacity")

    def cases(self) -> DataFrame:
        return state_cases(self.series)

    def capacity(self) -> DataFrame:
        return capacity_totals(self.capacity_raw)

    def states(self) -> DataFrame:
        return state_rows(self.provinces)

    def interest(self) -> DataFrame:
        responses = read_table(self.spark, self.source_dir, "trend_responses")
        terms = read_table(self.spark, self.source_dir, "search_terms")
        return trends.interest_daily(responses, trends.score_column_names(terms))

    def air(self) -> DataFrame:
        pages = read_table(self.spark, self.source_dir, "air_pages")
        return air.state_daily(air.region_daily(pages))

    def panel(self) -> DataFrame:
        return assemble_panel(self.cases(), self.capacity(), self.states(), self.interest(), self.air())


def panel_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state-day panel as a plan (not written)."""
    return PanelSources(spark, source_dir).panel()


# ----------------------------------------------------------------------------- jobs


def county_daily_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide county series as one row per distinct series and day."""
    return county_long(read_table(spark, source_dir, "case_series_wide"))


def state_daily_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed cases and deaths per state and day."""
    return state_cases(read_table(spark, source_dir, "case_series_wide"))


def state_capacity_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """ICU beds, population and population aged 60+ per state."""
    return capacity_totals(read_table(spark, source_dir, "county_capacity"))


def county_state_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """County code to state code and lookup name, with a name check."""
    return county_lookup(
        read_table(spark, source_dir, "county_capacity"), read_table(spark, source_dir, "provinces")
    )


def state_daily_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grocery and hospital visits side by side per state and day."""
    return state_visits(
        read_table(spark, source_dir, "visit_series_wide"),
        read_table(spark, source_dir, "county_capacity"),
    )


def write_panel(panel: DataFrame, path: str) -> None:
    """Hand the panel over as CSV part files with a header; refuses an existing folder."""
    write_csv(panel.select(*PANEL_COLUMNS), path, header=True, mode="errorifexists")


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel hand-off back with the panel schema."""
    return read_csv(spark, path, PANEL_SCHEMA, header=True)


def state_day_panel(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Whole job: build the panel, write it as CSV with a header, return it read back."""
    out = out or fresh_output(spark, "state_day_panel")
    write_panel(panel_frame(spark, source_dir), out)
    return read_panel(spark, out)


def panel_csv_export(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """The panel's CSV hand-off: written to a new folder, read back with its schema."""
    return state_day_panel(spark, source_dir, out)


def panel_with_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel with visit totals added by a left join."""
    panel = panel_frame(spark, source_dir)
    visits = state_daily_visits(spark, source_dir).select("geo_code", "obs_date", "grocery", "hospital")
    return panel.join(visits, ["geo_code", "obs_date"], "left").select(*PANEL_COLUMNS, "grocery", "hospital")


def panel_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` panel rows by date, then code; a top-n, so the sort is a
    per-partition top-n followed by a merge of ``n`` rows per partition."""
    top = panel_frame(spark, source_dir).orderBy("obs_date", "geo_code").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("obs_date", "geo_code")).alias("rank"),
        "geo_code", "obs_date", "confirmed", "deaths", "mortality_rate",
    )


def unmatched_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which states the panel's inner joins drop, and which source each one lacks."""
    src = PanelSources(spark, source_dir)
    # Each source is computed once, for its flag and for the panel.
    state_cases_, capacity_, interest_, air_ = (
        materialize(df) for df in (src.cases(), src.capacity(), src.interest(), src.air())
    )
    states = src.states().select("state_key", "geo_code")
    raw_keys = (
        src.series.select(state_key("province_state").alias("state_key"))
        .union(src.capacity_raw.select(state_key("state_name").alias("state_key")))
        .distinct()
    )
    orphans = raw_keys.join(states, "state_key", "left_anti").select(
        "state_key", F.lit(None).cast("string").alias("geo_code")
    )
    keys = states.unionByName(orphans)
    cases = state_cases_.select("state_key").distinct().withColumn("has_cases", F.lit(True))
    capacity = capacity_.select("state_key").withColumn("has_capacity", F.lit(True))
    interest = interest_.select("geo_code").distinct().withColumn("has_interest", F.lit(True))
    air_codes = air_.select("geo_code").distinct().withColumn("has_air", F.lit(True))
    panel = assemble_panel(state_cases_, capacity_, src.states(), interest_, air_)
    panel_rows = panel.groupBy("geo_code").agg(F.count(F.lit(1)).alias("panel_rows"))
    out = (
        keys.join(cases, "state_key", "left")
        .join(capacity, "state_key", "left")
        .join(interest, "geo_code", "left")
        .join(air_codes, "geo_code", "left")
        .join(panel_rows, "geo_code", "left")
    )
    return out.select(
        "state_key",
        "geo_code",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("has_cases", "has_capacity", "has_interest", "has_air")],
        F.coalesce("panel_rows", F.lit(0)).cast("long").alias("panel_rows"),
    )


# ------------------------------------------------------- SQL restatements (DuckDB)
# Each statement restates a job's result over the raw tables registered as views.

COUNTY_DAILY_LONG_SQL = """
WITH u AS (SELECT DISTINCT * FROM case_series_wide)
SELECT uid, fips, province_state, measure,
       CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS obs_date, value
FROM u UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))
"""

STATE_DAILY_CASES_SQL = f"""
WITH long AS ({COUNTY_DAILY_LONG_SQL}),
k AS (SELECT *, lower(trim(province_state)) AS state_key FROM long),
agg AS (
  SELECT state_key, obs_date,
         sum(value) FILTER (WHERE measure = 'confirmed') AS confirmed,
         sum(value) FILTER (WHERE measure = 'deaths') AS deaths,
         count(*) FILTER (WHERE measure = 'confirmed') AS nc,
         count(*) FILTER (WHERE measure = 'deaths') AS nd
  FROM k GROUP BY state_key, obs_date),
ns AS (SELECT state_key, count(DISTINCT uid) AS n_series FROM k GROUP BY state_key)
SELECT a.state_key, a.obs_date, a.confirmed, a.deaths, ns.n_series
FROM agg a JOIN ns USING (state_key) WHERE a.nc > 0 AND a.nd > 0
"""

STATE_CAPACITY_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM county_capacity)
SELECT lower(trim(state_name)) AS state_key, count(*) AS n_counties,
       sum(icu_beds) AS icu_beds, sum(total_population) AS total_population,
       sum(population_60_plus) AS population_60_plus
FROM u GROUP BY 1
"""

COUNTY_STATE_LOOKUP_SQL = """
WITH c AS (SELECT DISTINCT fips, state_name, geo_code FROM county_capacity),
p AS (SELECT geo_code, state_name AS lookup_name FROM provinces WHERE state_name IS NOT NULL)
SELECT c.fips, c.geo_code, p.lookup_name AS state_name,
       CASE WHEN p.lookup_name IS NULL THEN NULL
            ELSE lower(trim(c.state_name)) = lower(trim(p.lookup_name)) END AS name_matches
FROM c LEFT JOIN p ON c.geo_code = p.geo_code
"""

STATE_DAILY_VISITS_SQL = """
WITH u AS (SELECT DISTINCT * FROM visit_series_wide),
codes AS (SELECT DISTINCT fips, geo_code FROM county_capacity WHERE geo_code IS NOT NULL),
melted AS (
  SELECT fips, venue, CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS obs_date, value
  FROM u UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d_')))),
long AS (
  SELECT codes.geo_code, m.fips, m.venue, m.obs_date, m.value
  FROM melted m JOIN codes ON m.fips = codes.fips
  WHERE m.venue IN ('grocery', 'hospital')),
agg AS (
  SELECT geo_code, obs_date,
         sum(value) FILTER (WHERE venue = 'grocery') AS grocery,
         sum(value) FILTER (WHERE venue = 'hospital') AS hospital,
         count(*) FILTER (WHERE venue = 'grocery') AS ng,
         count(*) FILTER (WHERE venue = 'hospital') AS nh
  FROM long GROUP BY geo_code, obs_date),
nc AS (SELECT geo_code, count(DISTINCT fips) AS n_counties FROM long GROUP BY geo_code)
SELECT a.geo_code, a.obs_date, a.grocery, a.hospital, nc.n_counties
FROM agg a JOIN nc USING (geo_code) WHERE a.ng > 0 AND a.nh > 0
"""

STATE_DAY_PANEL_SQL = f"""
WITH cases AS ({STATE_DAILY_CASES_SQL}),
cap AS ({STATE_CAPACITY_TOTALS_SQL}),
st AS (SELECT geo_code, state_name, state_latitude, lower(trim(state_name)) AS state_key
       FROM provinces WHERE state_name IS NOT NULL),
interest AS ({trends.SEARCH_INTEREST_DAILY_SQL}),
airq AS ({air.AIR_QUALITY_DAILY_SQL})
SELECT st.geo_code, st.state_name, cases.obs_date, cases.confirmed, cases.deaths, cap.icu_beds,
       cap.total_population, cap.population_60_plus, st.state_latitude AS latitude,
       CASE WHEN cases.deaths IS NULL OR cases.confirmed IS NULL THEN NULL
            WHEN cases.confirmed = 0 THEN 0.0 ELSE cases.deaths / cases.confirmed END AS mortality_rate,
       CASE WHEN cap.icu_beds = 0 THEN NULL ELSE cap.population_60_plus / cap.icu_beds END
         AS residents_60_per_icu_bed,
       interest.mask, interest.face_mask, interest.covid_19, interest.coronavirus, interest.sanitizer,
       airq.air_value_avg
FROM cases
JOIN cap USING (state_key)
JOIN st USING (state_key)
JOIN interest ON interest.geo_code = st.geo_code AND interest.obs_date = cases.obs_date
JOIN airq ON airq.geo_code = st.geo_code AND airq.obs_date = cases.obs_date
WHERE cases.obs_date BETWEEN DATE '2020-01-22' AND DATE '2020-04-20'
"""

PANEL_WITH_VISITS_SQL = f"""
WITH p AS ({STATE_DAY_PANEL_SQL}), v AS ({STATE_DAILY_VISITS_SQL})
SELECT p.*, v.grocery, v.hospital
FROM p LEFT JOIN v ON v.geo_code = p.geo_code AND v.obs_date = p.obs_date
"""

PANEL_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY obs_date, geo_code) AS INTEGER) AS rank, geo_code, obs_date,
       confirmed, deaths, mortality_rate
FROM ({STATE_DAY_PANEL_SQL})
ORDER BY obs_date, geo_code LIMIT 20
"""

UNMATCHED_STATES_SQL = f"""
WITH st AS (SELECT lower(trim(state_name)) AS state_key, geo_code FROM provinces WHERE state_name IS NOT NULL),
raw AS (SELECT lower(trim(province_state)) AS state_key FROM case_series_wide
        UNION SELECT lower(trim(state_name)) FROM county_capacity),
keys AS (SELECT state_key, geo_code FROM st
         UNION ALL SELECT state_key, CAST(NULL AS VARCHAR) FROM raw WHERE state_key NOT IN (SELECT state_key FROM st)),
cases AS (SELECT DISTINCT state_key FROM ({STATE_DAILY_CASES_SQL})),
cap AS (SELECT DISTINCT state_key FROM ({STATE_CAPACITY_TOTALS_SQL})),
interest AS (SELECT DISTINCT geo_code FROM ({trends.SEARCH_INTEREST_DAILY_SQL})),
airq AS (SELECT DISTINCT geo_code FROM ({air.AIR_QUALITY_DAILY_SQL})),
pr AS (SELECT geo_code, count(*) AS panel_rows FROM ({STATE_DAY_PANEL_SQL}) GROUP BY geo_code)
SELECT k.state_key, k.geo_code,
       k.state_key IN (SELECT state_key FROM cases) AS has_cases,
       k.state_key IN (SELECT state_key FROM cap) AS has_capacity,
       coalesce(k.geo_code IN (SELECT geo_code FROM interest), false) AS has_interest,
       coalesce(k.geo_code IN (SELECT geo_code FROM airq), false) AS has_air,
       coalesce(pr.panel_rows, 0) AS panel_rows
FROM keys k LEFT JOIN pr ON pr.geo_code = k.geo_code
"""
