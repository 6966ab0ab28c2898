"""DataFrame -> DataFrame operators: reshaping, ordering, scorecards, models, metrics."""
