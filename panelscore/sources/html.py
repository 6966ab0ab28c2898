"""Extraction from fetched HTML pages, as column expressions.

Pages are parsed where they are stored: each function is a regular-expression plan over
the ``html`` column, evaluated inside the scan's stage, so no page crosses a shuffle to
be parsed and a malformed page yields NULLs or empty arrays instead of an error.
Patterns stay within the syntax that Java and RE2 share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelscore.functions.columns import trimmed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


BLANKS = " \t\n\r\f"


def strip_tags(c: Column | str) -> Column:
    """Text of an HTML fragment: inner tags removed, outer white space trimmed. The
    regular expression only runs on fragments that contain a tag."""
    x = _col(c)
    text = F.when(F.instr(x, "<") > 0, F.regexp_replace(x, r"<[^>]*>", "")).otherwise(x)
    return F.trim(text, F.lit(BLANKS))


def attribute_values(html: Column | str, tag: str, attr: str) -> Column:
    """``array<string>`` of the ``attr`` values of every ``<tag>`` element, single- or
    double-quoted, in document order (a tag without the attribute gives '')."""
    tags = F.regexp_extract_all(_col(html), F.lit(rf"(?i)<{tag}\b[^>]*>"), 0)
    dq = rf"(?i)\s{attr}\s*=\s*\"([^\"]*)\""
    sq = rf"(?i)\s{attr}\s*=\s*'([^']*)'"
    return F.transform(
        tags,
        lambda t: F.when(t.rlike(dq), F.regexp_extract(t, dq, 1)).otherwise(
            F.regexp_extract(t, sq, 1)
        ),
    )


def first_element_text(html: Column | str, tag: str) -> Column:
    """Text of the first ``<tag>`` element; NULL when the page has none."""
    pattern = rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"
    h = _col(html)
    return F.when(h.rlike(pattern), strip_tags(F.regexp_extract(h, pattern, 1)))


def text_after_closing(html: Column | str, tag: str) -> Column:
    """Text directly after the first ``</tag>`` up to the next ``<``, trimmed; NULL when
    the page has no such closing tag."""
    pattern = rf"(?is)</{tag}\s*>([^<]*)"
    h = _col(html)
    return F.when(h.rlike(pattern), trimmed(F.regexp_extract(h, pattern, 1)))


def after_last(text: Column | str, sep: str) -> Column:
    """Part after the last ``sep``, trimmed; NULL when there is no ``sep``."""
    t = _col(text)
    return F.when(F.instr(t, sep) > 0, trimmed(F.substring_index(t, sep, -1)))


def cell_texts(html: Column | str, tag: str = "td") -> Column:
    """``array<string>``: text of every ``<tag>`` cell in document order."""
    cells = F.regexp_extract_all(_col(html), F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"), 1)
    return F.transform(cells, strip_tags)


def table_records(cells: Column | str, width: int, fields: Sequence[str]) -> Column:
    """Cut a flat cell array into records of ``width`` cells.

    Returns ``array<struct<record:int, <fields>...>>``: record k holds cells
    ``width*k`` to ``width*k + width - 1``, named by ``fields`` (the first
    ``len(fields)`` cells of each record). A short last record is kept, its missing
    cells NULL.
    """
    c = _col(cells)
    n_records = F.floor((F.size(c) + (width - 1)) / width).cast("int")
    ks = F.sequence(F.lit(0), n_records - 1)
    return F.when(
        n_records > 0,
        F.transform(
            ks,
            lambda k: F.struct(
                k.alias("record"),
                *[F.get(c, k * width + i).alias(name) for i, name in enumerate(fields)],
            ),
        ),
    ).otherwise(F.array().cast(
        "array<struct<record:int," + ",".join(f"{f}:string" for f in fields) + ">>"
    ))
