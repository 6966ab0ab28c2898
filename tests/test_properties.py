"""Properties: levels agree with their definition; results do not depend on partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelscore.functions.columns import level_by_cuts
from panelscore.operators import scorecard as sc

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([1.0, 2.0, 2.5])),
    min_size=1, max_size=40,
)
cuts = st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=3).map(sorted)


def _level(x, cs):
    if x is None or math.isnan(x):
        return None
    for i, c in enumerate(cs):
        if x <= c:
            return i + 1
    return len(cs) + 1


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, cs=cuts)
def test_levels_match_definition(spark, xs, cs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x double")
    got = [r[0] for r in df.orderBy("i").select(level_by_cuts("x", cs)).collect()]
    assert got == [_level(x, cs) for x in xs]


def test_woe_does_not_depend_on_partitioning(spark):
    rows = [(1 + (i * 7) % 2, 1 + (i * 5) % 3, 1 + (i * 11) % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "level_mr int, level_a int, level_b int")
    factors = [sc.Factor(n, n, f"level_{n}", (1.5, 2.5)) for n in "ab"]

    def table(frame):
        return sorted(tuple(r) for r in sc.woe_table(sc.contingency(frame, factors)).collect())

    base = table(df)
    assert table(df.repartition(7)) == base
    assert table(df.coalesce(1)) == base
    assert table(df.orderBy(F.rand(1))) == base
