"""Ready-made analyses over a folder of landed tables.

Every function takes a Spark session and the folder holding the landed tables
(``quotes``, ``fx_quotes``, ``instruments``, ``forecast_requests``) and returns a lazy
DataFrame; jobs that write are in ``plans.jobs``. Defaults are the reference workload:
90-bar analysis window, 30-bar levels, 30-day horizon, dollars per ounce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auspex.functions import units
from auspex.operators import (
    alerts,
    daily,
    forecast,
    fx,
    indicators,
    known,
    lira,
    models,
    quotes,
    reports,
    requests,
    stationarity,
)
from auspex.sources import landed


# ---- inputs -------------------------------------------------------------------------


def bars_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily bars computed from the landed quotes."""
    return daily.daily_bars(landed.read_quotes(spark, data_dir))


def fx_bars_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rates computed from the landed exchange-rate quotes."""
    return daily.fx_daily_bars(landed.read_fx_quotes(spark, data_dir))


# ---- quote rows -----------------------------------------------------------------------


def strip_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.strip_timezone(landed.read_quotes(spark, data_dir))


def resolve_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.resolve_close(landed.read_quotes(spark, data_dir))


def merge_quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.merge_quote_revisions(landed.read_quotes(spark, data_dir))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.clean_bars(landed.read_quotes(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.drop_missing(landed.read_quotes(spark, data_dir))


def quote_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.quote_validation_report(landed.read_quotes(spark, data_dir))


# ---- daily regrouping -------------------------------------------------------------------


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.resample_daily(landed.read_quotes(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.forward_fill(resample_daily(spark, data_dir).drop("n_rows"))


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.backward_fill(resample_daily(spark, data_dir).drop("n_rows"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.series_coverage(landed.read_quotes(spark, data_dir))


def latest_fx_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.latest_fx_rate(fx_bars_of(spark, data_dir))


# ---- indicators ---------------------------------------------------------------------------


def difference(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.difference(bars_of(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.daily_returns(bars_of(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.moving_averages(bars_of(spark, data_dir))


def rolling_stddev(
    spark: SparkSession, data_dir: str, n: int = indicators.BOLLINGER_SIZE
) -> DataFrame:
    return indicators.rolling_stddev(bars_of(spark, data_dir), n)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.bollinger_bands(bars_of(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.rsi(bars_of(spark, data_dir))


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.ema(bars_of(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.macd(bars_of(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.technical_indicators(bars_of(spark, data_dir))


def pivot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.pivot_points(bars_of(spark, data_dir))


# ---- reports --------------------------------------------------------------------------------


def tail_rows(spark: SparkSession, data_dir: str, n: int = reports.ANALYSIS_BARS) -> DataFrame:
    return reports.tail_rows(bars_of(spark, data_dir), n)


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_observation(bars_of(spark, data_dir))


def latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_change(bars_of(spark, data_dir))


def volatility(spark: SparkSession, data_dir: str, n: int = reports.ANALYSIS_BARS) -> DataFrame:
    return reports.volatility(bars_of(spark, data_dir), n)


def support_resistance(spark: SparkSession, data_dir: str, m: int = reports.LEVEL_BARS) -> DataFrame:
    return reports.support_resistance(bars_of(spark, data_dir), m)


def support_resistance_high_low(
    spark: SparkSession, data_dir: str, m: int = reports.LEVEL_BARS
) -> DataFrame:
    return reports.support_resistance_high_low(bars_of(spark, data_dir), m)


def horizon_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.horizon_changes(bars_of(spark, data_dir))


def trend_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_regime(bars_of(spark, data_dir))


def trend_regime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trend_regime_counts(
        trend_regime(spark, data_dir), landed.read_instruments(spark, data_dir)
    )


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.freshness_report(bars_of(spark, data_dir), landed.read_instruments(spark, data_dir))


def instrument_master_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.instrument_master_check(
        landed.read_instruments(spark, data_dir), landed.read_quotes(spark, data_dir)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_return_quantiles(daily_returns(spark, data_dir))


def market_snapshot(spark: SparkSession, data_dir: str, unit: str = units.USD_OUNCE) -> DataFrame:
    return reports.market_snapshot(bars_of(spark, data_dir), fx_bars_of(spark, data_dir), unit)


def snapshot_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.snapshot_all_units(bars_of(spark, data_dir), fx_bars_of(spark, data_dir))


def analysis_window(
    spark: SparkSession,
    data_dir: str,
    unit: str = units.USD_OUNCE,
    n: int = reports.ANALYSIS_BARS,
) -> DataFrame:
    return reports.analysis_window(bars_of(spark, data_dir), fx_bars_of(spark, data_dir), unit, n)


def format_report(spark: SparkSession, data_dir: str, unit: str = units.USD_OUNCE) -> DataFrame:
    return reports.format_report(market_snapshot(spark, data_dir, unit), unit)


# ---- units and currencies ----------------------------------------------------------------------


def ounce_to_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.ounce_to_gram(bars_of(spark, data_dir))


def quote_in_unit(spark: SparkSession, data_dir: str, unit: str = units.USD_OUNCE) -> DataFrame:
    return fx.quote_in_unit(bars_of(spark, data_dir), fx_bars_of(spark, data_dir), unit)


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.convert_currency(
        bars_of(spark, data_dir), fx_bars_of(spark, data_dir), landed.read_instruments(spark, data_dir)
    )


# ---- native forecasts ------------------------------------------------------------------------------


def forecast_calendar(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON, start_date=None
) -> DataFrame:
    return forecast.forecast_calendar(bars_of(spark, data_dir), h, start_date)


def linear_forecast(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON, start_date=None
) -> DataFrame:
    return forecast.linear_forecast(bars_of(spark, data_dir), h, start_date)


def drift_forecast(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON, start_date=None
) -> DataFrame:
    return forecast.drift_forecast(bars_of(spark, data_dir), h, start_date)


def linear_forecast_summary(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON, unit: str = units.USD_OUNCE
) -> DataFrame:
    bars = bars_of(spark, data_dir)
    return forecast.forecast_summary(
        forecast.linear_forecast(bars, h), bars, fx_bars_of(spark, data_dir), unit
    )


def linear_forecast_backtest(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    return forecast.linear_forecast_backtest(bars_of(spark, data_dir), h)


def drift_forecast_backtest(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    return forecast.drift_forecast_backtest(bars_of(spark, data_dir), h)


# ---- requests -----------------------------------------------------------------------------------------


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_validation(
        landed.read_forecast_requests(spark, data_dir), landed.read_instruments(spark, data_dir)
    )


def request_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the newest price behind each valid request was, and what that day's price is now."""
    valid = requests.valid_requests(landed.read_forecast_requests(spark, data_dir), landed.read_instruments(spark, data_dir))
    return known.request_data_audit(valid, landed.read_quotes(spark, data_dir), bars_of(spark, data_dir))


def request_linear_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = requests.valid_requests(
        landed.read_forecast_requests(spark, data_dir), landed.read_instruments(spark, data_dir)
    )
    return requests.request_linear_forecasts(
        valid, bars_of(spark, data_dir), fx_bars_of(spark, data_dir)
    )


def serve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = requests.valid_requests(
        landed.read_forecast_requests(spark, data_dir), landed.read_instruments(spark, data_dir)
    )
    return requests.serve_forecast_requests(
        valid, bars_of(spark, data_dir), fx_bars_of(spark, data_dir)
    )


# ---- model inputs and stationarity -------------------------------------------------------------------


def positive_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity.positive_shift(bars_of(spark, data_dir))


def log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity.log_prices(bars_of(spark, data_dir))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity.series_eligibility(bars_of(spark, data_dir))


def adf_test(spark: SparkSession, data_dir: str, series: str = "levels") -> DataFrame:
    return stationarity.adf_test(log_prices(spark, data_dir), series)


def make_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity.make_stationary(log_prices(spark, data_dir))


# ---- fitted models ---------------------------------------------------------------------------------------


def arima_fit(spark: SparkSession, data_dir: str, p: int = 1, d: int | None = None, q: int = 1) -> DataFrame:
    return models.arima_fit(bars_of(spark, data_dir), p, d, q)


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    h: int = forecast.DEFAULT_HORIZON,
    start_date=None,
    order: tuple = models.DEFAULT_ORDER,
) -> DataFrame:
    return models.arima_forecast(arima_fit(spark, data_dir, *order), h, start_date)


def arima_fixed_order(
    spark: SparkSession, data_dir: str, p: int = 1, d: int = 1, q: int = 1,
    h: int = forecast.DEFAULT_HORIZON,
) -> DataFrame:
    return models.arima_fixed_order(bars_of(spark, data_dir), p, d, q, h)


def seasonal_forecast(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON, start_date=None
) -> DataFrame:
    return models.seasonal_forecast(bars_of(spark, data_dir), h, start_date)


def forecast_with_fallback(
    spark: SparkSession,
    data_dir: str,
    h: int = forecast.DEFAULT_HORIZON,
    start_date=None,
    order: tuple = models.DEFAULT_ORDER,
) -> DataFrame:
    return models.forecast_with_fallback(bars_of(spark, data_dir), h, order, start_date)


def forecast_summary(
    spark: SparkSession,
    data_dir: str,
    h: int = forecast.DEFAULT_HORIZON,
    unit: str = units.USD_OUNCE,
    order: tuple = models.DEFAULT_ORDER,
) -> DataFrame:
    bars = bars_of(spark, data_dir)
    chosen = models.forecast_with_fallback(bars, h, order)
    return forecast.forecast_summary(chosen, bars, fx_bars_of(spark, data_dir), unit)


def history_with_forecast(
    spark: SparkSession,
    data_dir: str,
    h: int = forecast.DEFAULT_HORIZON,
    unit: str = units.USD_OUNCE,
    order: tuple = models.DEFAULT_ORDER,
) -> DataFrame:
    bars = bars_of(spark, data_dir)
    chosen = models.forecast_with_fallback(bars, h, order)
    return forecast.history_with_forecast(bars, chosen, fx_bars_of(spark, data_dir), unit)


def forecast_backtest(spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON) -> DataFrame:
    return models.forecast_backtest(bars_of(spark, data_dir), h)


def forecast_accuracy_by_model(
    spark: SparkSession, data_dir: str, h: int = forecast.DEFAULT_HORIZON
) -> DataFrame:
    return models.forecast_accuracy_by_model(forecast_backtest(spark, data_dir, h))


def quarantined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote rows whose timestamp text is unreadable, with the reason."""
    return quotes.unreadable_rows(landed.read_quotes(spark, data_dir)).select(
        "symbol", "source", "ts", "received_at", "reason"
    )


def intraday_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.intraday_range(landed.read_quotes(spark, data_dir))


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest lira rate of every currency, through the dollar where no lira pair exists."""
    return fx.cross_rates(latest_fx_rate(spark, data_dir))


# ---- prices at the rate of their day, alerts, model orders ---------------------------------------


def lira_gram_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lira.lira_gram_history(
        bars_of(spark, data_dir), fx_bars_of(spark, data_dir), landed.read_instruments(spark, data_dir)
    )


def lira_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return lira.lira_change_attribution(
        bars_of(spark, data_dir), fx_bars_of(spark, data_dir), landed.read_instruments(spark, data_dir)
    )


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.price_alerts(bars_of(spark, data_dir))


def alert_performance(spark: SparkSession, data_dir: str, h: int = alerts.HORIZON) -> DataFrame:
    return alerts.alert_performance(bars_of(spark, data_dir), h)
