"""Panel hand-offs of an earlier stage: CSV files with that stage's own column names.

Each file is one text value. Its header decides where a column is, so files may order their
columns differently, leave some out or add others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.functions.columns import state_key
from panelscore.plans.panel import PANEL_COLUMNS, PANEL_SCHEMA
from panelscore.sources.tables import read_table

#: Columns whose name in the files differs from the panel's.
FILE_NAMES = {
    "state_name": "Province_State",
    "obs_date": "Date",
    "icu_beds": "ICU_Beds",
    "total_population": "Total_Population",
    "population_60_plus": "Population_Aged_60_plus",
    "latitude": "usa_state_latitude",
    "mortality_rate": "Mortality_Rate",
    "residents_60_per_icu_bed": "Residents_Aged_60_plus_Per_Each_ICU_Bed",
    "face_mask": "face mask",
    "covid_19": "covid-19",
    "air_value_avg": "Air_value_avg_perday",
}
DATE_FORMAT = "yyyy/M/d"
# A line may hold line breaks inside quotes; a cell is quoted or free of commas.
_LINE = r'(?:[^"\r\n]++|"[^"]*+")++'
_CELL = r',("(?:[^"]++|"")*+"|[^,]*+)'


def csv_lines(text: Column | str) -> Column:
    """The non-blank lines of a CSV text."""
    return F.filter(F.regexp_extract_all(text, F.lit(_LINE), F.lit(0)), lambda line: F.trim(line) != "")


def csv_cells(line: Column) -> Column:
    """The cells of a CSV line, without their quotes."""
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1)),
        lambda c: F.when(
            c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(c),
    )


def panel_rows(files: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per data line of the CSV texts in ``content``, in the panel's columns. Missing columns, empty
    cells and cells that don't parse as their type give NULL. ``geo_code`` is that of the one
    state of this name, blanks around it and case ignored."""
    lines = files.select(csv_lines("content").alias("lines")).select(
        csv_cells(F.get("lines", F.lit(0))).alias("header"), F.explode(F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1)))).alias("line")
    )
    cells = lines.select("header", csv_cells(F.col("line")).alias("cells"))

    def cell(name: str) -> Column:
        place = F.array_position("header", FILE_NAMES.get(name, name)).cast("int")
        return F.nullif(F.get("cells", place - 1), F.lit(""))

    kinds = {f.name: f.dataType.simpleString() for f in PANEL_SCHEMA.fields if f.name != "geo_code"}
    parsed = cells.select(*[
        (F.try_to_date(cell(n), DATE_FORMAT) if kind == "date" else cell(n).try_cast(kind)).alias(n) for n, kind in kinds.items()
    ])
    states = provinces.where("state_name is not null").groupBy(state_key("state_name").alias("_key")).agg(
        F.when(F.count("*") == 1, F.first("geo_code")).alias("geo_code")
    )
    return parsed.withColumn("_key", state_key("state_name")).join(states, "_key", "left").select(*PANEL_COLUMNS)


def panel_csv_export_legacy_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earlier stage's panel files as panel rows."""
    return panel_rows(read_table(spark, source_dir, "panel_handoffs"), read_table(spark, source_dir, "provinces"))
