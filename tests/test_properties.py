"""Properties that hold for any input: results do not depend on row order, partition count
or other series; fills are idempotent; RSI stays within [0, 100]; support <= pivot <=
resistance."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auspex.operators import daily, indicators, reports
from auspex.sources import schemas
from tests.compare import differences

D0 = dt.date(2023, 1, 1)

closes_strategy = st.lists(
    st.one_of(st.none(), st.floats(min_value=-50, max_value=5000, allow_nan=False)),
    min_size=1,
    max_size=60,
)

SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def frame(spark, series: dict[str, list], partitions: int, reverse: bool = False):
    rows = [
        (symbol, D0 + dt.timedelta(days=i), c, c, c, c, 1.0)
        for symbol, closes in series.items()
        for i, c in enumerate(closes)
    ]
    if reverse:
        rows.reverse()
    return spark.createDataFrame(rows, schemas.BARS).repartition(partitions)


@SETTINGS
@given(a=closes_strategy, b=closes_strategy)
def test_order_partitions_and_neighbours_do_not_matter(spark, a, b):
    together = frame(spark, {"A": a, "B": b}, 5)
    alone = frame(spark, {"A": a}, 1, reverse=True)
    for op in (indicators.rsi, indicators.moving_averages, reports.volatility, reports.trend_regime):
        left = [r for r in op(together).collect() if r["symbol"] == "A"]
        right = op(alone).collect()
        assert not differences(left, right), op.__name__


@SETTINGS
@given(a=closes_strategy)
def test_fills_are_idempotent(spark, a):
    df = frame(spark, {"A": a}, 3)
    once = daily.forward_fill(df)
    assert not differences(daily.forward_fill(once).collect(), once.collect())
    back = daily.backward_fill(df)
    assert not differences(daily.backward_fill(back).collect(), back.collect())


@SETTINGS
@given(a=st.lists(st.floats(min_value=0.01, max_value=5000, allow_nan=False), min_size=14, max_size=60))
def test_rsi_bounds_and_level_order(spark, a):
    df = frame(spark, {"A": a}, 2)
    for r in indicators.rsi(df).collect():
        assert r["rsi"] is None or -1e-9 <= r["rsi"] <= 100 + 1e-9
    lv = reports.support_resistance(df).collect()[0]
    assert lv["support"] <= lv["pivot"] + 1e-9 and lv["pivot"] <= lv["resistance"] + 1e-9
