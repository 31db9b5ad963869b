"""Bars as known at each request, against bars built anew from what had landed by then."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from auspex.operators import daily, known
from auspex.sources import landed, schemas

START = dt.datetime(2024, 3, 1)


def landed_quotes():
    """Invented quotes that land late, are revised (also to a missing price) and repeat."""
    rng, rows = random.Random(4), []
    for symbol, source in (("A", "feed_a"), ("A", "feed_b"), ("A", None), ("B", "feed_a"), ("C", "feed_a")):
        for _ in range(60):
            ts = START + dt.timedelta(days=rng.randrange(12), hours=rng.choice([0, 9]))
            at = ts + dt.timedelta(hours=rng.choice([1, 2, 30, 200]))
            close = rng.choice([None, float("nan"), 5.0, 7.25, 9.5]) if source != "feed_b" or ts.day > 9 else None
            prices = [1.0, 2.0, 0.5, close, rng.choice([None, 4.0, 6.5])]
            rows += [(symbol, rng.choice([str(ts), str(ts) + "+03:00"]), *prices, 1.0, 0.0, 0.0, source, at)] * rng.choice([1, 1, 2])
    return rows + [("B", "N/A", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, "feed_a", START)]


def test_known_bars_equal_bars_built_at_each_request(spark):
    rows, rng = landed_quotes(), random.Random(5)
    times = [START - dt.timedelta(days=1), START + dt.timedelta(days=90), START + dt.timedelta(days=90, hours=5)]
    times += [START + dt.timedelta(hours=rng.randrange(500)) for _ in range(30)] + [r[-1] for r in rows[::40]]
    asked = [(n, "ABCD"[n % 4] if n > 8 else "A", at) for n, at in enumerate(times + times[-4:])]
    quotes = spark.createDataFrame(rows, schemas.QUOTES)
    valid = spark.createDataFrame(asked, "request_id bigint, symbol string, requested_at timestamp_ntz")
    bars = daily.daily_bars(quotes)
    got = {r["request_id"]: r for r in known.request_data_audit(valid, quotes, bars).collect()}

    # Each request's own quotes, under a symbol of its own.
    own = [(f"{n}", *r[1:]) for n, symbol, at in asked for r in rows if r[0] == symbol and r[-1] <= at]
    last = daily.daily_bars(spark.createDataFrame(own, schemas.QUOTES)).groupBy("symbol").agg(F.max_by(F.struct("date", "close"), "date").alias("bar"))
    want = {int(r["symbol"]): r["bar"] for r in last.collect()}
    now = {(r["symbol"], r["date"]): r["close"] for r in bars.collect()}
    assert len(got) == len(asked) and {r[0] for r in asked} - set(want)
    for n, symbol, at in asked:
        date, close = want.get(n, (None, None))
        assert (got[n]["symbol"], got[n]["known_date"]) == (symbol, date)
        assert got[n]["known_close"] == (None if close is None else pytest.approx(close))
        assert got[n]["days_old"] == (date and (at.date() - date).days)
        assert got[n]["current_close"] == now.get((symbol, date))


def test_odd_quotes_and_requests_keep_their_meaning(spark):
    """Made-up rows: equal closes count apart if another column differs; rows without symbol or landing time don't count."""
    def quote(symbol, received, **values):
        row = dict.fromkeys(schemas.QUOTES.fieldNames())
        return row | {"symbol": symbol, "source": "a", "ts": "2024-03-01 09:00:00", "received_at": received} | values

    later = START + dt.timedelta(days=1)
    rows = [quote("A", later, close=4.0, open=1.0), quote("A", later, close=4.0, open=2.0), quote("A", later, close=7.0)] * 2
    rows += [quote("A", None, close=90.0), quote(None, later, close=50.0), quote("B", None, close=60.0)]
    rows += [quote("A", START + dt.timedelta(hours=1), close=float("inf"))]  # replaced before anyone asked
    raw = spark.createDataFrame(rows, schemas.QUOTES)
    asked = [(1, "A", later), (2, "A", later), (3, "A", None), (4, "B", later), (5, None, later), (6, "A", START)]
    valid = spark.createDataFrame(asked, "request_id bigint, symbol string, requested_at timestamp_ntz")
    got = {r["request_id"]: r[2:] for r in known.request_data_audit(valid, raw, daily.daily_bars(raw)).collect()}
    found, none = (START.date(), 5.0, 1, 5.0), (None,) * 4
    assert got == {1: found, 2: found, 3: none, 4: none, 5: none, 6: none}


def test_quotes_are_prepared_once_for_known_and_current_bars(spark, small_dir, monkeypatch):
    raw, stored = landed.read_quotes(spark, small_dir), []
    valid = raw.selectExpr("monotonically_increasing_id() AS request_id", "symbol", "received_at AS requested_at").limit(50)
    monkeypatch.setattr(type(raw), "checkpoint", lambda df, eager=True: stored.append(df) or df)
    known.request_data_audit(valid, raw, daily.daily_bars(raw))
    [states] = stored
    states.collect()
    plan = states._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "stock_splits#" in line for line in plan.splitlines()) == 1
    assert plan.count("FlatMapGroupsInPandas") == 1
