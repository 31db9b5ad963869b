"""Reference SQL (DuckDB dialect) for the analyses whose result plain SQL can state.

Each constant is one statement over the landed tables registered as views named
``quotes``, ``fx_quotes``, ``instruments`` and ``forecast_requests``. They restate the
rules of the Spark queries independently (no shared code path) and the test suite
compares the two. The shared steps (parsing, counting, daily bars) are common table
expressions composed into each statement.
"""

from __future__ import annotations


def _nan_null(col: str) -> str:
    # NaN compares oddly in some readers; test it through its text form.
    return f"CASE WHEN lower(CAST({col} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {col} END"


def _parsed(table: str) -> str:
    return f"""
{table}_text AS (
    SELECT *, regexp_replace(ts, '^\\s+|\\s+$', '', 'g') AS _t FROM {table}
), {table}_time AS (
    SELECT * EXCLUDE (_t),
        CASE WHEN regexp_full_match(_t, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?([+-]\\d{{2}}:\\d{{2}})?')
                  AND (length(_t) < 19 OR TRY_CAST(substr(_t, 18, 2) AS INT) < 60)
             THEN try_strptime(substr(_t, 1, 10) || ' ' ||
                               CASE WHEN length(_t) >= 19 THEN substr(_t, 12, 8) ELSE '00:00:00' END,
                               '%Y-%m-%d %H:%M:%S')
        END AS local_ts,
        CASE WHEN length(_t) IN (16, 25)
             THEN (CASE WHEN substr(_t, length(_t) - 5, 1) = '-' THEN -1 ELSE 1 END)
                  * (TRY_CAST(substr(_t, length(_t) - 4, 2) AS INT) * 60 + TRY_CAST(substr(_t, length(_t) - 1, 2) AS INT))
        END AS _offset
    FROM {table}_text
)"""


def _counted(table: str, key: str, prices: tuple[str, ...], extra: tuple[str, ...]) -> str:
    cols = ", ".join(f"{_nan_null(c)} AS {c}" for c in prices)
    more = "".join(f", {c}" for c in extra)
    return f"""
{table}_counted AS (
    SELECT * EXCLUDE (_latest) FROM (
        SELECT *, max(received_at) OVER (PARTITION BY {key}, source, local_ts) AS _latest
        FROM (SELECT DISTINCT {key}, source, local_ts, CAST(local_ts AS DATE) AS local_date,
                     {cols}{more}, received_at
              FROM {table}_time WHERE local_ts IS NOT NULL)
    ) WHERE received_at = _latest
)"""


def _daily(table: str, key: str, cols: tuple[str, ...]) -> str:
    means = ", ".join(
        "avg(CASE WHEN f.has_close THEN c.close ELSE c.adj_close END) AS close"
        if c == "close"
        else f"avg(c.{c}) AS {c}"
        for c in cols
    )
    plain = ", ".join(f"d.{c}" for c in cols)
    ffill = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in cols)
    bfill = ", ".join(f"coalesce({c}, first_value({c} IGNORE NULLS) OVER w) AS {c}" for c in cols)
    return f"""
{table}_feeds AS (
    SELECT {key}, source, count(close) > 0 AS has_close FROM {table}_counted GROUP BY ALL
), {table}_days AS (
    SELECT c.{key}, c.local_date AS date, {means}, count(*) AS n_rows
    FROM {table}_counted c JOIN {table}_feeds f USING ({key}, source) GROUP BY ALL
), {table}_grid AS (
    SELECT {key}, CAST(g.d AS DATE) AS date
    FROM (SELECT {key}, min(date) AS lo, max(date) AS hi FROM {table}_days GROUP BY ALL) s,
         LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d) g
), {table}_resampled AS (
    SELECT g.{key}, g.date, {plain}, coalesce(d.n_rows, 0) AS n_rows
    FROM {table}_grid g LEFT JOIN {table}_days d USING ({key}, date)
), {table}_ffilled AS (
    SELECT {key}, date, {ffill} FROM {table}_resampled
    WINDOW w AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), {table}_bars AS (
    SELECT {key}, date, {bfill} FROM {table}_ffilled
    WINDOW w AS (PARTITION BY {key} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)"""


_QUOTE_PRICES = ("open", "high", "low", "close", "adj_close", "volume")
_BAR_COLS = ("open", "high", "low", "close", "volume")
_FX_COLS = ("open", "high", "low", "close")

QUOTE_CTES = _parsed("quotes") + "," + _counted("quotes", "symbol", _QUOTE_PRICES, ("dividends", "stock_splits"))
BARS_CTES = QUOTE_CTES + "," + _daily("quotes", "symbol", _BAR_COLS) + ", bars AS (SELECT * FROM quotes_bars)"
FX_CTES = (
    _parsed("fx_quotes")
    + ","
    + _counted("fx_quotes", "pair", _QUOTE_PRICES, ())
    + ","
    + _daily("fx_quotes", "pair", _FX_COLS)
    + ", fx_bars AS (SELECT * FROM fx_quotes_bars)"
)
# The latest dollar-lira rate, or the default 30.0 when there is none.
USDTRY_CTE = """
usdtry AS (
    SELECT coalesce(max(rate), 30.0) AS rate, max(rate) IS NULL AS rate_defaulted
    FROM (SELECT arg_max_null(close, date) AS rate FROM fx_bars WHERE pair = 'USDTRY')
)"""

BARS_SQL = "WITH " + BARS_CTES + " SELECT * FROM bars"

FX_BARS_SQL = "WITH " + FX_CTES + " SELECT * FROM fx_bars"

RESAMPLE_DAILY_SQL = "WITH " + BARS_CTES + " SELECT * FROM quotes_resampled"

FORWARD_FILL_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
       last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
       last_value(volume IGNORE NULLS) OVER w AS volume
FROM quotes_resampled
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BACKWARD_FILL_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, first_value(open IGNORE NULLS) OVER w AS open, first_value(high IGNORE NULLS) OVER w AS high,
       first_value(low IGNORE NULLS) OVER w AS low, first_value(close IGNORE NULLS) OVER w AS close,
       first_value(volume IGNORE NULLS) OVER w AS volume
FROM quotes_resampled
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

STRIP_TIMEZONE_SQL = "WITH " + _parsed("quotes") + """
SELECT symbol, source, ts, local_ts, CASE WHEN local_ts IS NOT NULL THEN _offset END AS offset_minutes, received_at
FROM quotes_time"""

RESOLVE_CLOSE_SQL = f"""
SELECT symbol, source,
    CASE WHEN count(CASE WHEN {_nan_null('close')} IS NOT NULL THEN 1 END) > 0 THEN 'close'
         WHEN count(CASE WHEN {_nan_null('adj_close')} IS NOT NULL THEN 1 END) > 0 THEN 'adj_close'
         ELSE 'none' END AS close_from,
    count(*) AS rows
FROM quotes GROUP BY ALL"""

MERGE_QUOTE_REVISIONS_SQL = "WITH " + QUOTE_CTES + """
SELECT symbol, source, local_ts, open, high, low, close, adj_close, volume, dividends, stock_splits, received_at
FROM quotes_counted"""

DROP_MISSING_SQL = "WITH " + QUOTE_CTES + """,
feeds AS (SELECT symbol, source, count(close) > 0 AS has_close FROM quotes_counted GROUP BY ALL)
SELECT symbol, source, local_ts, close FROM (
    SELECT c.symbol, c.source, c.local_ts, CASE WHEN f.has_close THEN c.close ELSE c.adj_close END AS close
    FROM quotes_counted c JOIN feeds f USING (symbol, source)
) WHERE close IS NOT NULL"""

CLEAN_BARS_SQL = "WITH " + QUOTE_CTES + """,
feeds AS (SELECT symbol, source, count(close) > 0 AS has_close FROM quotes_counted GROUP BY ALL),
resolved AS (
    SELECT c.* REPLACE (CASE WHEN f.has_close THEN c.close ELSE c.adj_close END AS close)
    FROM quotes_counted c JOIN feeds f USING (symbol, source)
)
SELECT symbol, source, local_ts,
    last_value(open IGNORE NULLS) OVER w AS open, last_value(high IGNORE NULLS) OVER w AS high,
    last_value(low IGNORE NULLS) OVER w AS low, last_value(close IGNORE NULLS) OVER w AS close,
    last_value(volume IGNORE NULLS) OVER w AS volume
FROM resolved
WINDOW w AS (PARTITION BY symbol ORDER BY local_ts, source, received_at, close NULLS FIRST, open NULLS FIRST,
             high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

INTRADAY_RANGE_SQL = "WITH " + QUOTE_CTES + """,
feeds AS (SELECT symbol, source, count(close) > 0 AS has_close FROM quotes_counted GROUP BY ALL)
SELECT symbol, date, n_rows, high, low, high - low AS range,
       (high - low) / nullif(mean_close, 0) * 100 AS range_pct
FROM (
    SELECT c.symbol, c.local_date AS date, count(*) AS n_rows, max(c.high) AS high, min(c.low) AS low,
           avg(CASE WHEN f.has_close THEN c.close ELSE c.adj_close END) AS mean_close
    FROM quotes_counted c JOIN feeds f USING (symbol, source) GROUP BY ALL
)"""

SERIES_COVERAGE_SQL = "WITH " + BARS_CTES + """,
raw AS (SELECT symbol, count(*) AS raw_rows FROM quotes GROUP BY ALL),
runs AS (
    SELECT symbol, date, n_rows,
           sum(CASE WHEN n_rows > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY date) AS grp
    FROM quotes_resampled
), gaps AS (
    SELECT symbol, max(len) AS longest_gap FROM (
        SELECT symbol, grp, count(*) FILTER (WHERE n_rows = 0) AS len FROM runs GROUP BY ALL
    ) GROUP BY ALL
)
SELECT r.symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS grid_days,
       count(*) FILTER (WHERE n_rows > 0) AS observed_days, count(*) FILTER (WHERE n_rows = 0) AS filled_days,
       any_value(g.longest_gap) AS longest_gap, any_value(raw.raw_rows) AS raw_rows, sum(n_rows) AS counted_rows
FROM quotes_resampled r JOIN gaps g USING (symbol) JOIN raw USING (symbol)
GROUP BY r.symbol"""

QUOTE_VALIDATION_REPORT_SQL = "WITH " + _parsed("quotes") + """,
grouped AS (
    SELECT symbol, ts, open, high, low, close, adj_close, volume, dividends, stock_splits, source, received_at,
           any_value(local_ts) AS local_ts, count(*) AS mult
    FROM quotes_time GROUP BY ALL
), flagged AS (
    SELECT *, local_ts IS NOT NULL AND received_at < max(received_at) OVER (PARTITION BY symbol, source, local_ts) AS sup
    FROM grouped
)
SELECT symbol, sum(mult) AS rows,
    coalesce(sum(mult) FILTER (WHERE local_ts IS NULL), 0) AS bad_ts,
    sum(mult) - count(*) AS repeats,
    count(*) FILTER (WHERE sup) AS superseded,
    coalesce(sum(mult) FILTER (WHERE close IS NULL OR isnan(close) OR lower(CAST(close AS VARCHAR)) LIKE '%nan%'), 0) AS null_close,
    coalesce(sum(mult) FILTER (WHERE close <= 0 AND NOT lower(CAST(close AS VARCHAR)) LIKE '%nan%'), 0) AS non_positive_close,
    coalesce(sum(mult) FILTER (WHERE high IS NOT NULL AND low IS NOT NULL
                               AND NOT lower(CAST(high AS VARCHAR)) LIKE '%nan%'
                               AND NOT lower(CAST(low AS VARCHAR)) LIKE '%nan%' AND high < low), 0) AS high_below_low,
    coalesce(sum(mult) FILTER (WHERE local_ts IS NOT NULL
                               AND received_at >= CAST(CAST(local_ts AS DATE) AS TIMESTAMP) + INTERVAL 8 DAY), 0) AS late
FROM flagged GROUP BY symbol"""

LATEST_OBSERVATION_SQL = "WITH " + BARS_CTES + """
SELECT symbol, max(date) AS last_date, arg_max_null(close, date) AS last_close, count(*) AS n_bars
FROM bars GROUP BY symbol"""

LATEST_CHANGE_SQL = "WITH " + BARS_CTES + """
SELECT symbol, last_close, previous_close,
       (last_close - previous_close) / nullif(previous_close, 0) * 100 AS change_pct
FROM (
    SELECT symbol,
           max(close) FILTER (WHERE rk = 1) AS last_close,
           max(close) FILTER (WHERE rk = 2) AS previous_close
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars)
    GROUP BY symbol
)"""

VOLATILITY_SQL = "WITH " + BARS_CTES + """
SELECT symbol, count(r) AS n_returns, stddev_samp(r) AS volatility_pct
FROM (
    SELECT symbol, (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS r
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars)
    WHERE rk <= 90
) GROUP BY symbol"""

_LEVELS = """
SELECT symbol, support, (resistance + support + last_close) / 3 AS pivot, resistance, last_close
FROM (
    SELECT symbol, min({low}) AS support, max({high}) AS resistance,
           max(close) FILTER (WHERE rk = 1) AS last_close
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars)
    WHERE rk <= 30 GROUP BY symbol
)"""

SUPPORT_RESISTANCE_SQL = "WITH " + BARS_CTES + _LEVELS.format(low="close", high="close")
SUPPORT_RESISTANCE_HIGH_LOW_SQL = "WITH " + BARS_CTES + _LEVELS.format(low="low", high="high")

PIVOT_POINTS_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, p AS pivot, 2 * p - low AS r1, p + (high - low) AS r2, 2 * p - high AS s1, p - (high - low) AS s2
FROM (SELECT *, (high + low + close) / 3 AS p FROM bars)"""

TAIL_ROWS_SQL = "WITH " + BARS_CTES + """
SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INT) AS recency FROM bars)
WHERE recency <= 90"""

HORIZON_CHANGES_SQL = "WITH " + BARS_CTES + """
SELECT symbol, last_close,
       (last_close - b30) / nullif(b30, 0) * 100 AS change_30d, (last_close - b90) / nullif(b90, 0) * 100 AS change_90d,
       (last_close - b180) / nullif(b180, 0) * 100 AS change_180d, (last_close - b365) / nullif(b365, 0) * 100 AS change_365d
FROM (
    SELECT symbol, max(close) FILTER (WHERE rk = 1) AS last_close, max(close) FILTER (WHERE rk = 31) AS b30,
           max(close) FILTER (WHERE rk = 91) AS b90, max(close) FILTER (WHERE rk = 181) AS b180,
           max(close) FILTER (WHERE rk = 366) AS b365
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars)
    GROUP BY symbol
)"""

_TREND = """
trend AS (
    SELECT symbol, ma20, ma50, ma200,
        CASE WHEN ma20 - ma50 > 1e-12 * greatest(abs(ma20), abs(ma50))
                  AND ma50 - ma200 > 1e-12 * greatest(abs(ma50), abs(ma200)) THEN 'strong_up'
             WHEN ma50 - ma20 > 1e-12 * greatest(abs(ma20), abs(ma50))
                  AND ma200 - ma50 > 1e-12 * greatest(abs(ma50), abs(ma200)) THEN 'strong_down'
             ELSE 'uncertain' END AS trend
    FROM (
        SELECT symbol,
            CASE WHEN count(close) FILTER (WHERE rk <= 20) = 20 THEN avg(close) FILTER (WHERE rk <= 20) END AS ma20,
            CASE WHEN count(close) FILTER (WHERE rk <= 50) = 50 THEN avg(close) FILTER (WHERE rk <= 50) END AS ma50,
            CASE WHEN count(close) FILTER (WHERE rk <= 200) = 200 THEN avg(close) FILTER (WHERE rk <= 200) END AS ma200
        FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars)
        GROUP BY symbol
    )
)"""

TREND_REGIME_SQL = "WITH " + BARS_CTES + "," + _TREND + " SELECT * FROM trend"

TREND_REGIME_COUNTS_SQL = "WITH " + BARS_CTES + "," + _TREND + """
SELECT asset_class, trend, n_symbols, n_symbols / sum(n_symbols) OVER (PARTITION BY asset_class) AS share
FROM (
    SELECT i.asset_class, t.trend, count(*) AS n_symbols
    FROM trend t LEFT JOIN instruments i USING (symbol) GROUP BY ALL
)"""

_FULL = "CASE WHEN count(close) OVER w{n} = {n} THEN {agg}(close) OVER w{n} END"


def _frame(n: int) -> str:
    return f"w{n} AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


DIFFERENCE_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, close, diff1, diff1 - lag(diff1) OVER w AS diff2
FROM (SELECT symbol, date, close, close - lag(close) OVER w AS diff1 FROM bars
      WINDOW w AS (PARTITION BY symbol ORDER BY date))
WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

DAILY_RETURNS_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, close, (close / nullif(lag(close) OVER w, 0) - 1) * 100 AS return_pct
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)"""

MOVING_AVERAGES_SQL = (
    "WITH "
    + BARS_CTES
    + " SELECT symbol, date, "
    + ", ".join(_FULL.format(n=n, agg="avg") + f" AS ma{n}" for n in (7, 20, 30, 50, 90, 200))
    + " FROM bars WINDOW "
    + ", ".join(_frame(n) for n in (7, 20, 30, 50, 90, 200))
)

ROLLING_STDDEV_SQL = (
    "WITH " + BARS_CTES + " SELECT symbol, date, " + _FULL.format(n=20, agg="stddev_samp")
    + " AS sd FROM bars WINDOW " + _frame(20)
)

BOLLINGER_BANDS_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, m AS middle, m + 2 * sd AS upper, m - 2 * sd AS lower FROM (
    SELECT symbol, date, """ + _FULL.format(n=20, agg="avg") + " AS m, " + _FULL.format(
    n=20, agg="stddev_samp"
) + " AS sd FROM bars WINDOW " + _frame(20) + ")"

RSI_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date,
    CASE WHEN count(*) OVER w = 14 AND avg(g) OVER w + avg(l) OVER w <> 0
         THEN 100 * avg(g) OVER w / (avg(g) OVER w + avg(l) OVER w) END AS rsi
FROM (
    SELECT symbol, date, greatest(coalesce(close - lag(close) OVER s, 0), 0) AS g,
           greatest(-coalesce(close - lag(close) OVER s, 0), 0) AS l
    FROM bars WINDOW s AS (PARTITION BY symbol ORDER BY date)
)
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)"""

OUNCE_TO_GRAM_SQL = "WITH " + BARS_CTES + " SELECT symbol, date, close, close / 31.1035 AS close_per_gram FROM bars"

LATEST_FX_RATE_SQL = "WITH " + FX_CTES + """
SELECT pair, max(date) AS last_date, arg_max_null(close, date) AS rate FROM fx_bars GROUP BY pair"""

QUOTE_IN_UNIT_SQL = "WITH " + BARS_CTES + "," + FX_CTES + "," + USDTRY_CTE + """
SELECT symbol, date, 'USD/Ons' AS unit, '$' AS currency_sign, close AS value FROM bars"""

CONVERT_CURRENCY_SQL = "WITH " + BARS_CTES + "," + FX_CTES + """,
latest AS (SELECT pair, arg_max_null(close, date) AS rate FROM fx_bars GROUP BY pair)
SELECT b.symbol, b.date, i.currency, b.close,
    CASE WHEN i.currency = 'TRY' THEN 1.0 ELSE coalesce(l.rate, 30.0) END AS rate,
    i.currency <> 'TRY' AND l.rate IS NULL AS rate_defaulted,
    b.close * CASE WHEN i.currency = 'TRY' THEN 1.0 ELSE coalesce(l.rate, 30.0) END AS close_try
FROM bars b JOIN instruments i USING (symbol) LEFT JOIN latest l ON l.pair = i.currency || 'TRY'"""

MARKET_SNAPSHOT_SQL = "WITH " + BARS_CTES + "," + FX_CTES + "," + USDTRY_CTE + "," + _TREND + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars),
win AS (
    SELECT symbol, date, close, rk,
           CASE WHEN rk < 90 THEN (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 END AS r
    FROM ranked WHERE rk <= 90
), agg AS (
    SELECT symbol, max(date) AS last_date, max(close) FILTER (WHERE rk = 1) AS last_price,
           max(close) FILTER (WHERE rk = 2) AS prev, stddev_samp(r) AS volatility_pct,
           min(close) FILTER (WHERE rk <= 30) AS support, max(close) FILTER (WHERE rk <= 30) AS resistance
    FROM win GROUP BY symbol
)
SELECT a.symbol, 'USD/Ons' AS unit, a.last_date, a.last_price,
       (a.last_price - a.prev) / nullif(a.prev, 0) * 100 AS change_pct, a.volatility_pct, a.support,
       (a.resistance + a.support + a.last_price) / 3 AS pivot, a.resistance, t.trend,
       CAST(NULL AS DOUBLE) AS rate, u.rate_defaulted
FROM agg a JOIN trend t USING (symbol), usdtry u"""

FORECAST_CALENDAR_SQL = "WITH " + BARS_CTES + """
SELECT symbol, CAST(s AS INT) AS step, CAST(last_date + CAST(s AS INT) AS DATE) AS date
FROM (SELECT symbol, max(date) AS last_date FROM bars GROUP BY symbol), range(1, 31) AS t(s)"""

LINEAR_FORECAST_SQL = "WITH " + BARS_CTES + """,
anchors AS (
    SELECT symbol, max(date) AS last_date, arg_max_null(close, date) AS last_close,
           (arg_max_null(close, date) - arg_min_null(close, date)) / 6 AS slope
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars) WHERE rk <= 7
    GROUP BY symbol
)
SELECT symbol, CAST(s AS INT) AS step, CAST(last_date + CAST(s AS INT) AS DATE) AS date,
       last_close + (s - 1) * slope AS value, 'linear' AS model
FROM anchors, range(1, 31) AS t(s)"""

DRIFT_FORECAST_SQL = "WITH " + BARS_CTES + """,
anchors AS (
    SELECT symbol, max(date) AS last_date, arg_max_null(close, date) AS last_close,
           (arg_max_null(close, date) - arg_min_null(close, date)) / 7 AS slope
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars) WHERE rk <= 8
    GROUP BY symbol HAVING count(*) = 8
)
SELECT symbol, CAST(s AS INT) AS step, CAST(last_date + CAST(s AS INT) AS DATE) AS date,
       last_close + s * slope AS value, 'drift' AS model
FROM anchors, range(1, 31) AS t(s)"""

_BACKTEST = """,
eligible AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
           count(*) OVER (PARTITION BY symbol) AS n, count(close) OVER (PARTITION BY symbol) AS nc
    FROM bars
), framed AS (
    SELECT *, n - 30 AS cut FROM eligible WHERE n > 30 AND nc = n AND n >= {min_n}
), anchors AS (
    SELECT symbol, any_value(cut) AS cut,
           max(close) FILTER (WHERE rn = cut) AS last_close,
           max(close) FILTER (WHERE rn = {base_rn}) AS base
    FROM framed GROUP BY symbol
)
SELECT f.symbol, CAST(a.cut AS BIGINT) AS n_train, avg(abs(fc - f.close)) AS mae, avg(fc - f.close) AS bias,
       avg(CASE WHEN f.close <> 0 THEN abs(fc - f.close) / abs(f.close) * 100 END) AS mape
FROM (SELECT f.*, {forecast} AS fc FROM framed f JOIN anchors a USING (symbol) WHERE f.rn > f.cut) f
JOIN anchors a USING (symbol)
GROUP BY f.symbol, a.cut"""

LINEAR_FORECAST_BACKTEST_SQL = "WITH " + BARS_CTES + _BACKTEST.format(
    min_n=31,
    base_rn="greatest(cut - 6, 1)",
    forecast="a.last_close + (f.rn - f.cut - 1) * (a.last_close - a.base) / 6",
)

DRIFT_FORECAST_BACKTEST_SQL = "WITH " + BARS_CTES + _BACKTEST.format(
    min_n=38,
    base_rn="cut - 7",
    forecast="a.last_close + (f.rn - f.cut) * (a.last_close - a.base) / 7",
)

POSITIVE_SHIFT_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, close, shift, close + shift AS shifted FROM (
    SELECT symbol, date, close,
           CASE WHEN min(close) OVER (PARTITION BY symbol) <= 0 THEN abs(min(close) OVER (PARTITION BY symbol)) + 1 ELSE 0.0 END AS shift
    FROM bars
)"""

LOG_PRICES_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, shift, ln(close + shift) AS log_close FROM (
    SELECT symbol, date, close,
           CASE WHEN min(close) OVER (PARTITION BY symbol) <= 0 THEN abs(min(close) OVER (PARTITION BY symbol)) + 1 ELSE 0.0 END AS shift
    FROM bars WHERE close IS NOT NULL
)"""

SERIES_ELIGIBILITY_SQL = "WITH " + BARS_CTES + """
SELECT symbol, count(close) AS n_points, count(close) >= 10 AS seasonal_ok, count(close) >= 10 AS arima_ok_d0,
       count(close) - 1 >= 10 AS arima_ok_d1, count(close) - 2 >= 10 AS arima_ok_d2
FROM bars GROUP BY symbol"""

FRESHNESS_REPORT_SQL = "WITH " + BARS_CTES + """,
obs AS (SELECT symbol, max(date) AS last_date, arg_max_null(close, date) AS last_close, count(*) AS n_bars FROM bars GROUP BY symbol)
SELECT o.symbol, o.last_date, o.last_close, o.n_bars,
       CAST(date_diff('day', o.last_date, max(o.last_date) OVER ()) AS INT) AS days_behind,
       i.name, i.asset_class, i.currency
FROM obs o LEFT JOIN instruments i USING (symbol)"""

INSTRUMENT_MASTER_CHECK_SQL = """
WITH q AS (SELECT symbol, count(*) AS raw_rows FROM quotes GROUP BY symbol),
m AS (
    SELECT symbol,
        CASE WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing'
             WHEN name <> regexp_replace(name, '^\\s+|\\s+$', '', 'g') THEN 'padded'
             WHEN length(name) > 200 THEN 'long'
             ELSE 'ok' END AS name_status
    FROM instruments
)
SELECT coalesce(m.symbol, q.symbol) AS symbol, m.symbol IS NOT NULL AS in_master, q.symbol IS NOT NULL AS in_quotes,
       coalesce(q.raw_rows, 0) AS raw_rows, m.name_status
FROM m FULL OUTER JOIN q ON m.symbol = q.symbol"""

REQUEST_CTES = """
requests_resolved AS (
    SELECT *, upper(regexp_replace(symbol_text, '^\\s+|\\s+$', '', 'g')) AS sym,
        CASE WHEN unit IS NULL THEN 'USD/Ons'
             WHEN lower(regexp_replace(unit, '^\\s+|\\s+$', '', 'g')) = 'usd/ons' THEN 'USD/Ons'
             WHEN lower(regexp_replace(unit, '^\\s+|\\s+$', '', 'g')) = 'usd/gram' THEN 'USD/Gram'
             WHEN lower(regexp_replace(unit, '^\\s+|\\s+$', '', 'g')) = 'tl/gram' THEN 'TL/Gram' END AS u
    FROM forecast_requests
), requests_ordered AS (
    SELECT *, lag(requested_at) OVER (PARTITION BY sym, u, p, d, q, horizon_days, start_date, refresh
                                      ORDER BY requested_at, request_id) AS prev_at
    FROM requests_resolved
), requests_graded AS (
    SELECT *,
        CASE WHEN sym NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL) THEN 'unknown_symbol'
             WHEN u IS NULL THEN 'bad_unit'
             WHEN p NOT BETWEEN 0 AND 5 OR q NOT BETWEEN 0 AND 5 OR (d IS NOT NULL AND d NOT BETWEEN 0 AND 2) THEN 'bad_order'
             WHEN horizon_days NOT BETWEEN 7 AND 60 THEN 'bad_horizon'
             WHEN prev_at IS NOT NULL AND requested_at <= prev_at + INTERVAL 10 SECOND THEN 'duplicate'
             ELSE 'ok' END AS status
    FROM requests_ordered
)"""

REQUEST_VALIDATION_SQL = "WITH " + REQUEST_CTES + """
SELECT request_id, sym AS symbol, u AS unit, status FROM requests_graded"""

REQUEST_LINEAR_FORECASTS_SQL = "WITH " + BARS_CTES + "," + FX_CTES + "," + USDTRY_CTE + "," + REQUEST_CTES + """,
anchors AS (
    SELECT symbol, max(date) AS last_date, arg_max_null(close, date) AS last_close,
           (arg_max_null(close, date) - arg_min_null(close, date)) / 6 AS slope
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars) WHERE rk <= 7
    GROUP BY symbol
)
SELECT g.request_id, g.sym AS symbol, CAST(t.s AS INT) AS step,
    CAST(CASE WHEN g.start_date IS NOT NULL THEN g.start_date + CAST(t.s - 1 AS INT)
              ELSE a.last_date + CAST(t.s AS INT) END AS DATE) AS date,
    g.u AS unit,
    CASE g.u WHEN 'USD/Gram' THEN (a.last_close + (t.s - 1) * a.slope) / 31.1035
             WHEN 'TL/Gram' THEN (a.last_close + (t.s - 1) * a.slope) / 31.1035 * x.rate
             ELSE a.last_close + (t.s - 1) * a.slope END AS value
FROM requests_graded g JOIN anchors a ON a.symbol = g.sym, range(1, 61) AS t(s), usdtry x
WHERE g.status = 'ok' AND t.s <= g.horizon_days"""

ANALYSIS_WINDOW_SQL = "WITH " + BARS_CTES + """
SELECT symbol, date, 'USD/Ons' AS unit, close,
    CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma7,
    CASE WHEN count(close) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma30,
    CASE WHEN count(close) OVER w90 = 90 THEN avg(close) OVER w90 END AS ma90,
    (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS change_pct
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars) WHERE rk <= 90)
WINDOW w7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)"""

LINEAR_FORECAST_SUMMARY_SQL = "WITH " + BARS_CTES + "," + FX_CTES + "," + USDTRY_CTE + """,
anchors AS (
    SELECT symbol, arg_max_null(close, date) AS last_close,
           (arg_max_null(close, date) - arg_min_null(close, date)) / 6 AS slope
    FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rk FROM bars) WHERE rk <= 7
    GROUP BY symbol
), hist AS (SELECT symbol, count(*) AS n_history FROM bars GROUP BY symbol)
SELECT symbol, 'linear' AS model, n_history, 30 AS horizon, 'USD/Ons' AS unit, CAST(NULL AS DOUBLE) AS rate,
       last_close AS last_price, last_close + 29 * slope AS final_forecast,
       (29 * slope) / nullif(last_close, 0) * 100 AS change_pct,
       CASE WHEN (29 * slope) / nullif(last_close, 0) * 100 > 0 THEN 'up'
            WHEN (29 * slope) / nullif(last_close, 0) * 100 IS NOT NULL THEN 'down' END AS direction
FROM anchors JOIN hist USING (symbol)"""


# Analyses with reference SQL, by name.
# Each day's own rate by DuckDB's as-of join.
LIRA_GRAM_HISTORY_SQL = "WITH " + BARS_CTES + "," + FX_CTES + """
SELECT i.instrument_id, b.symbol, b.date, b.close, CASE WHEN i.currency = 'TRY' THEN 1.0 ELSE f.close END AS rate,
       b.close / i.grams * CASE WHEN i.currency = 'TRY' THEN 1.0 ELSE f.close END AS price_try
FROM (SELECT *, CASE unit WHEN 'troy_ounce' THEN 31.1035 WHEN 'gram' THEN 1.0 ELSE 1000000.0 END AS grams, currency || 'TRY' AS pair
      FROM instruments WHERE asset_class = 'metal' AND unit IN ('troy_ounce', 'gram', 'tonne')) i
JOIN bars b USING (symbol) ASOF LEFT JOIN fx_bars f ON i.pair = f.pair AND b.date >= f.date"""

LIRA_CHANGE_ATTRIBUTION_SQL = "WITH " + BARS_CTES + "," + FX_CTES + """,
ranked AS (
    SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) - 1 AS back FROM bars
), ends AS (
    SELECT i.instrument_id, i.symbol, i.currency = 'TRY' AS lira, i.currency || 'TRY' AS pair, k AS bars_back,
           o.date AS from_date, n.date AS to_date, o.close AS old, n.close AS new
    FROM instruments i CROSS JOIN (SELECT unnest([30, 90, 180, 365]) AS k)
    JOIN ranked o ON o.symbol = i.symbol AND o.back = k JOIN ranked n ON n.symbol = i.symbol AND n.back = 0
), rated AS (
    SELECT e.* EXCLUDE (lira), CASE WHEN lira THEN 1.0 ELSE x.close END AS old_rate, CASE WHEN lira THEN 1.0 ELSE y.close END AS new_rate
    FROM ends e ASOF LEFT JOIN fx_bars x ON e.pair = x.pair AND e.from_date >= x.date
    ASOF LEFT JOIN fx_bars y ON e.pair = y.pair AND e.to_date >= y.date
)
SELECT instrument_id, symbol, bars_back, from_date, to_date, (new - old) / nullif(old, 0) * 100,
       (new_rate - old_rate) / nullif(old_rate, 0) * 100,
       (new * new_rate - old * old_rate) / nullif(old * old_rate, 0) * 100
FROM rated"""


BY_NAME = {
    "strip_timezone": STRIP_TIMEZONE_SQL,
    "resolve_close": RESOLVE_CLOSE_SQL,
    "merge_quote_revisions": MERGE_QUOTE_REVISIONS_SQL,
    "drop_missing": DROP_MISSING_SQL,
    "clean_bars": CLEAN_BARS_SQL,
    "quote_validation_report": QUOTE_VALIDATION_REPORT_SQL,
    "resample_daily": RESAMPLE_DAILY_SQL,
    "forward_fill": FORWARD_FILL_SQL,
    "backward_fill": BACKWARD_FILL_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "intraday_range": INTRADAY_RANGE_SQL,
    "ingest_prices": BARS_SQL,
    "ingest_fx": FX_BARS_SQL,
    "latest_fx_rate": LATEST_FX_RATE_SQL,
    "latest_observation": LATEST_OBSERVATION_SQL,
    "latest_change": LATEST_CHANGE_SQL,
    "volatility": VOLATILITY_SQL,
    "support_resistance": SUPPORT_RESISTANCE_SQL,
    "support_resistance_high_low": SUPPORT_RESISTANCE_HIGH_LOW_SQL,
    "pivot_points": PIVOT_POINTS_SQL,
    "tail_rows": TAIL_ROWS_SQL,
    "horizon_changes": HORIZON_CHANGES_SQL,
    "trend_regime": TREND_REGIME_SQL,
    "trend_regime_counts": TREND_REGIME_COUNTS_SQL,
    "difference": DIFFERENCE_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "moving_averages": MOVING_AVERAGES_SQL,
    "rolling_stddev": ROLLING_STDDEV_SQL,
    "bollinger_bands": BOLLINGER_BANDS_SQL,
    "rsi": RSI_SQL,
    "ounce_to_gram": OUNCE_TO_GRAM_SQL,
    "quote_in_unit": QUOTE_IN_UNIT_SQL,
    "convert_currency": CONVERT_CURRENCY_SQL,
    "market_snapshot": MARKET_SNAPSHOT_SQL,
    "analysis_window": ANALYSIS_WINDOW_SQL,
    "forecast_calendar": FORECAST_CALENDAR_SQL,
    "linear_forecast": LINEAR_FORECAST_SQL,
    "drift_forecast": DRIFT_FORECAST_SQL,
    "linear_forecast_backtest": LINEAR_FORECAST_BACKTEST_SQL,
    "drift_forecast_backtest": DRIFT_FORECAST_BACKTEST_SQL,
    "linear_forecast_summary": LINEAR_FORECAST_SUMMARY_SQL,
    "positive_shift": POSITIVE_SHIFT_SQL,
    "log_prices": LOG_PRICES_SQL,
    "series_eligibility": SERIES_ELIGIBILITY_SQL,
    "freshness_report": FRESHNESS_REPORT_SQL,
    "instrument_master_check": INSTRUMENT_MASTER_CHECK_SQL,
    "request_validation": REQUEST_VALIDATION_SQL,
    "request_linear_forecasts": REQUEST_LINEAR_FORECASTS_SQL,
    "lira_gram_history": LIRA_GRAM_HISTORY_SQL,
    "lira_change_attribution": LIRA_CHANGE_ATTRIBUTION_SQL,
}
