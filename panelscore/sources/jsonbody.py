"""Parsing of prefixed JSON API bodies, as column expressions.

An API body starts with a few junk characters before the JSON. ``parse_prefixed`` cuts
them, tests the rest for validity and reads the fields of an explicit schema, so that
malformed bodies are told apart from valid ones that lack a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A widget's request varies in shape between widgets, so it is kept as raw JSON text
# and read only for the widget a job picks.
WIDGETS_SCHEMA = (
    "struct<widgets: array<struct<id: string, token: string, request: string>>>"
)
GEO_MAP_SCHEMA = (
    "struct<default: struct<geoMapData: array<struct<geoCode: string, geoName: string, "
    "value: array<int>>>>>"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_prefixed(body: Column | str, schema: str, skip: int) -> Column:
    """Parse ``body`` less its first ``skip`` characters. NULL unless the rest is one valid
    JSON value; fields that the value lacks, or has in another shape, are NULL."""
    rest = F.substring(_col(body), skip + 1, 1 << 30)
    # Within brackets, junk after the value makes the whole invalid, and a second value shows.
    listed = F.try_parse_json(F.concat(F.lit("["), rest, F.lit("]")))
    element = lambda i: F.try_variant_get(listed, f"$[{i}]", "variant")
    valid = element(0).isNotNull() & element(1).isNull()
    empty = F.from_json(F.lit("{}"), schema)
    return F.when(valid, F.coalesce(F.from_json(rest, schema), empty))


def is_parsed(parsed: Column) -> Column:
    """True when the body was valid JSON."""
    return parsed.isNotNull()


def first_where(array: Column, field: str, value: str) -> Column:
    """First element of ``array`` whose ``field`` equals ``value`` exactly; NULL if none."""
    return F.get(F.filter(array, lambda e: e[field] == F.lit(value)), 0)


def window_start(time_window: Column | str) -> Column:
    """First date of a ``yyyy-MM-dd yyyy-MM-dd`` window."""
    return F.try_to_date(F.substring(_col(time_window), 1, 10), "yyyy-MM-dd")
