"""Prices at their day's rate, alerts and what followed them, and chosen model orders, against plain
loops over small series."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import numpy as np
import pytest

from auspex.operators import alerts, lira
from auspex.sources import schemas
from tests.compare import differences

START = dt.date(2024, 1, 1)


def series(symbol, closes, start=START):
    return [(symbol, start + dt.timedelta(days=i), *[None if c is None else float(c)] * 4, 0.0) for i, c in enumerate(closes)]


def day(n):
    return START + dt.timedelta(days=n)


INSTRUMENTS = [
    (1, "A", "metal", "troy_ounce", "USD"), (2, "B", "metal", "tonne", "TRY"), (3, "C", "metal", "gram", "GBP"),
    (4, "A", "metal", "gram", "EUR"), (5, "D", "energy", "barrel", "USD"), (6, "E", "metal", "index_point", "USD"), (7, "none", "metal", "gram", "USD"),
]
# Rates with gaps: nothing before day 3, nothing after day 12.
RATES = {"USD": {3: 30.0, 4: 31.0, 9: None, 12: 33.0}, "EUR": {0: 40.0}}


@pytest.fixture(scope="module")
def market(spark):
    instruments = spark.createDataFrame(INSTRUMENTS, "instrument_id bigint, symbol string, asset_class string, unit string, currency string")
    rates = [(f"{c}TRY", day(n), r) for c, of in RATES.items() for n, r in of.items()] + [("USDJPY", day(3), 9.0)]
    fx_bars = spark.createDataFrame(rates, "pair string, date date, close double")
    closes = {"A": [100, 0, -5, *range(10, 400)], "B": [2e6, None, 3e6], "C": [7.0], "D": list(range(60, 100)), "E": [1.0]}
    bars = spark.createDataFrame([r for s, c in closes.items() for r in series(s, c)], schemas.BARS)
    return bars, fx_bars, instruments, closes


def rate_on(currency, n):
    known = [d for d in RATES.get(currency, {}) if d <= n]
    return 1.0 if currency == "TRY" else RATES[currency][max(known)] if known else None


def test_each_day_has_its_own_rate(market):
    bars, fx_bars, instruments, closes = market
    grams = {"troy_ounce": 31.1035, "gram": 1.0, "tonne": 1e6}
    want = []
    for i, s, kind, unit, currency in INSTRUMENTS:
        for n, close in enumerate(closes.get(s, []) if kind == "metal" and unit in grams else []):
            rate = rate_on(currency, n)
            price = None if None in (close, rate) else close / grams[unit] * rate
            want.append((i, s, day(n), None if close is None else float(close), rate, price))
    got = lira.lira_gram_history(bars, fx_bars, instruments)
    assert not differences(got.collect(), want)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert not any(line for line in plan.splitlines() if "Join" in line and (">=" in line or "<=" in line))


def test_lira_change_is_the_product_of_price_and_rate(market):
    bars, fx_bars, instruments, closes = market
    change = lambda new, old: None if None in (new, old) or old == 0 else (new - old) / old * 100
    times = lambda a, b: None if None in (a, b) else a * b
    want = []
    for i, s, _, _, currency in INSTRUMENTS:
        for k in (30, 90, 180, 365):
            of = closes.get(s, [])
            if len(of) > k:
                end, start = len(of) - 1, len(of) - 1 - k
                new, old, now, then = of[end], of[start], rate_on(currency, end), rate_on(currency, start)
                want.append((i, s, k, day(start), day(end), change(new, old), change(now, then), change(times(new, now), times(old, then))))
    rows = lira.lira_change_attribution(bars, fx_bars, instruments).collect()
    assert not differences(rows, want)
    for r in rows:
        if None not in (r["price_pct"], r["rate_pct"]):
            assert 1 + r["lira_pct"] / 100 == pytest.approx((1 + r["price_pct"] / 100) * (1 + r["rate_pct"] / 100))


def plain_alerts(closes):
    above = lambda a, b: a - b > 1e-12 * max(abs(a), abs(b))
    mean = lambda i, n: sum(closes[i + 1 - n : i + 1]) / n if i + 1 >= n else None

    def trend(i):
        a, b, c = (mean(i, n) for n in (20, 50, 200))
        return None if c is None else "strong_up" if above(a, b) and above(b, c) else "strong_down" if above(b, a) and above(c, b) else "uncertain"

    for i, close in enumerate(closes):
        if i >= 30:
            high, low = max(closes[i - 30 : i]), min(closes[i - 30 : i])
            if above(close, high):
                yield i, "above_resistance", high
            if above(low, close):
                yield i, "below_support", low
        if i >= 19:
            middle, sd = mean(i, 20), statistics.stdev(closes[i - 19 : i + 1])
            if above(close, middle + 2 * sd):
                yield i, "above_band", middle + 2 * sd
            if above(middle - 2 * sd, close):
                yield i, "below_band", middle - 2 * sd
        if i >= 200 and trend(i) != trend(i - 1) and trend(i) != "uncertain":
            yield i, trend(i), None


def test_alerts_and_what_followed_equal_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    made = {s: [round(float(x), 2) for x in 50 + np.cumsum(rng.normal(size=n))] for s, n in (("X", 500), ("Y", 230), ("Z", 25))}
    made["F"] = [0.1 + 0.2] * 300
    bars = spark.createDataFrame([r for s, c in made.items() for r in series(s, c)], schemas.BARS)
    want, followed = [], []
    for s, closes in made.items():
        changes = {i: (closes[i + 30] / closes[i] - 1) * 100 for i in range(len(closes) - 30) if closes[i]}
        kinds = defaultdict(list)
        for i, kind, level in plain_alerts(closes):
            want.append((s, day(i), kind, closes[i], level))
            kinds[kind].append(i)
        for kind, at in kinds.items():
            known = [i for i in at if i in changes]
            mean = lambda values: sum(values) / len(values) if values else None
            rose = mean([float(closes[i + 30] > closes[i]) for i in known])
            followed.append((s, kind, len(at), len(known), mean([changes[i] for i in known]), rose, mean(list(changes.values()))))
    assert {k for _, _, k, _, _ in want} >= {"above_resistance", "below_support", "above_band", "below_band", "strong_up", "strong_down"}
    assert not differences(alerts.price_alerts(bars).collect(), want)
    assert not differences(alerts.alert_performance(bars).collect(), followed)


def arima_series(seed, phi=(), theta=(), d=0, n=2500):
    rng = np.random.default_rng(seed)
    e, z = rng.normal(size=n + 100) * 0.01, np.zeros(n + 100)
    for t in range(5, n + 100):
        z[t] = e[t] + sum(c * z[t - 1 - i] for i, c in enumerate(phi)) + sum(c * e[t - 1 - i] for i, c in enumerate(theta))
    z = z[100:]
    for _ in range(d):
        z = np.cumsum(z)
    return 4 + z
