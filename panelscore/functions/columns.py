"""Scalar column functions shared by the jobs.

They are plain ``Column -> Column`` builders over built-in Spark expressions, so the
optimizer can push them down and whole-stage codegen can compile them; none of them
calls into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def state_key(name: Column | str) -> Column:
    """Key for matching state names across sources: trimmed of blanks, lower case."""
    return F.lower(F.trim(_col(name)))


def guarded_rate(num: Column | str, den: Column | str, on_zero: float = 0.0) -> Column:
    """``num / den``, ``on_zero`` when ``den`` is 0, NULL when either side is NULL."""
    n, d = _col(num), _col(den)
    return F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(
        d == 0, F.lit(on_zero)
    ).otherwise(n / d)


def ratio(num: Column | str, den: Column | str) -> Column:
    """Unguarded ratio: NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num), _col(den))


def log_ratio(num: Column | str, den: Column | str) -> Column:
    """Natural log of ``num / den``; NULL when the ratio is NULL or not positive."""
    r = ratio(num, den)
    return F.when(r > 0, F.ln(r))


def round_even(c: Column | str, scale: int) -> Column:
    """Round half to even at ``scale`` decimals."""
    return F.bround(_col(c), scale)


def _is_missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def binary_target(rate: Column | str, threshold: float, inclusive: bool = True) -> Column:
    """Level 1 (good) at or below ``threshold`` (strictly below unless ``inclusive``),
    level 2 (bad) above; NULL for NULL or NaN."""
    x = _col(rate).cast("double")
    good = x <= threshold if inclusive else x < threshold
    return F.when(_is_missing(x), F.lit(None).cast("int")).when(good, F.lit(1)).otherwise(F.lit(2))


def level_by_cuts(value: Column | str, cuts: Sequence[float]) -> Column:
    """Ordinal level from right-closed cut points: 1 for ``x <= cuts[0]``, 2 for
    ``cuts[0] < x <= cuts[1]`` and so on, ``len(cuts) + 1`` above the last cut.
    NULL and NaN give NULL."""
    x = _col(value).cast("double")
    expr = F.when(_is_missing(x), F.lit(None).cast("int"))
    for i, cut in enumerate(cuts):
        expr = expr.when(x <= F.lit(float(cut)), F.lit(i + 1))
    return expr.otherwise(F.lit(len(cuts) + 1))


def valid_reading(text: Column | str, sentinel: int = 0) -> Column:
    """The whole text as an integer when it is one or more ASCII digits with a value
    other than ``sentinel``; NULL otherwise (blank, sentinel, ``n/a``, overflow)."""
    t = _col(text)
    n = F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))
    return F.when(n != sentinel, n)


def parse_date(c: Column | str, formats: Sequence[str]) -> Column:
    """First format that parses wins; NULL when none does."""
    x = _col(c)
    return F.coalesce(*[F.try_to_date(x, f) for f in formats])


def suffix(c: Column | str, n: int) -> Column:
    """Last ``n`` characters (codes only; readings are parsed whole)."""
    return F.right(_col(c), F.lit(n))


def excluding(c: Column | str, values: Sequence[object]) -> Column:
    """Predicate that keeps rows whose value is not among ``values``; like ``!=``, it
    is NULL for a NULL value, so a filter drops NULL keys too."""
    return ~_col(c).isin(*values)
