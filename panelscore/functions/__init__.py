"""Column expressions: ratios, levels, readings, dates. All native Spark expressions."""

from panelscore.functions.columns import (
    binary_target,
    excluding,
    guarded_rate,
    level_by_cuts,
    log_ratio,
    parse_date,
    ratio,
    round_even,
    state_key,
    suffix,
    trimmed,
    valid_reading,
)

__all__ = [
    "binary_target", "excluding", "guarded_rate", "level_by_cuts", "log_ratio", "parse_date", "ratio",
    "round_even", "state_key", "suffix", "trimmed", "valid_reading",
]
