"""Panel scorecards on Spark.

Builds an entity-by-day panel from raw collector output (wide county series, fetched
air-quality pages, search-interest API bodies), bins its factors, computes weight of
evidence and information value, turns model coefficients into scorecard points, and
trains and evaluates models on time-based splits. Every step is a DataFrame plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
