"""Forecast requests as users submit them: validation and answering.

Requests are free text: symbols in any case with stray white space, units in other
spellings, parameters out of range and double submissions a few seconds apart. Validation
resolves and grades every request; answering joins valid requests to per-symbol anchors
and expands each to its own horizon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auspex.functions import units
from auspex.operators import fx
from auspex.operators.forecast import MAX_HORIZON, MIN_HORIZON, line_anchors
from auspex.sources import storage

MAX_ORDER = 5
MAX_DIFFERENCING = 2
DUPLICATE_WINDOW_SECONDS = 10

# Fields that make two submissions the same request.
REQUEST_FIELDS = ("symbol", "unit", "p", "d", "q", "horizon_days", "start_date", "refresh")


def check_orders(p: int, d: int | None, q: int) -> None:
    """Reject ARIMA orders out of range; ``d`` may be left open."""
    for name, value, most in (("p", p, MAX_ORDER), ("d", 0 if d is None else d, MAX_DIFFERENCING), ("q", q, MAX_ORDER)):
        if not isinstance(value, int) or not 0 <= value <= most:
            raise ValueError(f"{name} must be an integer from 0 to {most}, got {value!r}")


def _epoch_seconds(ts):
    """Seconds since 1970 of a wall-clock timestamp, independent of the session zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def _with_repeat_flag(resolved: DataFrame) -> DataFrame:
    """Add ``_dup``: true when an earlier request (by time, then id) with the same fields was submitted
    at most ten seconds before.

    Requests are grouped by their fields and a ten-second time bucket, so even one request
    submitted very many times is spread over buckets. The nearest earlier submission is
    either the previous one in the same bucket or the last one of the bucket before; the
    latter comes from a per-bucket aggregate joined back (a join that adaptive execution
    can split if skewed)."""
    bucket = F.floor(_epoch_seconds(F.col("requested_at")) / DUPLICATE_WINDOW_SECONDS)
    staged = resolved.withColumn("_bucket", bucket)
    same = Window.partitionBy(*REQUEST_FIELDS, "_bucket").orderBy("requested_at", "request_id")
    staged = staged.withColumn("_prev_at", F.lag("requested_at").over(same))
    last = staged.groupBy(*REQUEST_FIELDS, "_bucket").agg(F.max("requested_at").alias("_last_at"))
    last = last.select(
        *[F.col(c).alias(f"_p_{c}") for c in REQUEST_FIELDS],
        (F.col("_bucket") + 1).alias("_p_bucket"),
        "_last_at",
    )
    cond = [staged[c].eqNullSafe(last[f"_p_{c}"]) for c in REQUEST_FIELDS]
    cond.append(staged["_bucket"] == last["_p_bucket"])
    joined = staged.join(last, cond, "left")
    nearest = F.coalesce(F.col("_prev_at"), F.col("_last_at"))
    limit = nearest + F.make_interval(secs=F.lit(DUPLICATE_WINDOW_SECONDS))
    return joined.select(*resolved.columns, (F.col("requested_at") <= limit).alias("_dup"))


def request_validation(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Resolve symbol and unit of every request and give its status: the first of
    unknown_symbol, bad_unit, bad_order, bad_horizon, duplicate, else ok.

    A duplicate repeats an earlier request's fields (NULL equal to NULL) at most ten
    seconds later; only the nearest earlier submission needs checking."""
    symbol = F.upper(F.regexp_replace(F.col("symbol_text"), r"(?U)^\s+|\s+$", ""))
    resolved = requests.withColumn("symbol", symbol).withColumn("unit", units.unit_column(F.col("unit")))
    known = instruments.select("symbol").distinct().withColumn("_known", F.lit(True))
    tagged = _with_repeat_flag(resolved).join(known, "symbol", "left")
    order_bad = (
        ~F.col("p").between(0, MAX_ORDER)
        | ~F.col("q").between(0, MAX_ORDER)
        | (F.col("d").isNotNull() & ~F.col("d").between(0, MAX_DIFFERENCING))
    )
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("unit").isNull(), F.lit("bad_unit"))
        .when(order_bad, F.lit("bad_order"))
        .when(~F.col("horizon_days").between(MIN_HORIZON, MAX_HORIZON), F.lit("bad_horizon"))
        .when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate"))
        .otherwise(F.lit("ok"))
    )
    return tagged.select("request_id", "symbol", "unit", status.alias("status"))


def valid_requests(requests: DataFrame, instruments: DataFrame) -> DataFrame:
    """Requests with status ok, with their resolved symbol and unit and all parameters."""
    graded = request_validation(requests, instruments).where(F.col("status") == "ok")
    params = requests.select(
        "request_id", "p", "d", "q", "horizon_days", "start_date", "refresh", "requested_at"
    )
    return graded.select("request_id", "symbol", "unit").join(params, "request_id")


def _request_steps(req: DataFrame) -> DataFrame:
    steps = F.explode(F.sequence(F.lit(1), F.col("horizon_days"))).alias("step")
    return req.select("*", steps)


def _request_date(last_date_col: str = "last_date"):
    return F.when(
        F.col("start_date").isNotNull(), F.date_add(F.col("start_date"), F.col("step") - 1)
    ).otherwise(F.date_add(F.col(last_date_col), F.col("step")))


def request_linear_forecasts(
    valid: DataFrame, bars: DataFrame, fx_bars: DataFrame
) -> DataFrame:
    """The straight-line forecast for every valid request over its own horizon, start
    date and unit. Requests whose symbol has no bars get no rows.

    Anchors are one row per symbol; a symbol named by a large share of the requests is a
    skewed join key that adaptive execution splits (or the anchors are broadcast)."""
    anchors = line_anchors(bars)
    joined = valid.join(anchors, "symbol", "inner")
    rated = fx.with_usd_try_rate(_request_steps(joined), fx_bars)
    value = F.col("last_close") + (F.col("step") - 1) * F.col("slope")
    return rated.select(
        "request_id",
        "symbol",
        F.col("step").cast("int").alias("step"),
        _request_date().alias("date"),
        "unit",
        units.in_unit_column(value, F.col("unit"), F.col("rate")).alias("value"),
    )


def serve_forecast_requests(valid: DataFrame, bars: DataFrame, fx_bars: DataFrame) -> DataFrame:
    """Answer every valid request with its own orders, horizon, start date and unit.

    Each distinct (symbol, p, d, q) is fitted once with the full fallback chain (ARIMA,
    seasonal, straight line) up to the longest horizon asked for it; requests then take
    their own steps, dates and unit. ``model`` records the model actually used and
    ``refreshed`` whether the request asked for freshly rebuilt data (bars are always
    rebuilt from the landed quotes when this job runs)."""
    from auspex.operators import models

    specs = valid.groupBy("symbol", "p", "d", "q", "start_date").agg(F.max("horizon_days").alias("_h"))
    # The fits are the expensive part: materialise them once in the shared checkpoint
    # folder so the join below, retries and lost executors never refit. The closes are
    # read twice, to choose differencing orders and to fit.
    storage.checkpoint_dir(valid.sparkSession)
    closes = bars.select("symbol", "date", "close").checkpoint(eager=True)
    paths = models.forecasts_by_spec(closes, specs).checkpoint(eager=True)
    cond = (
        (valid["symbol"] == paths["symbol"])
        & (valid["p"] == paths["p"])
        & valid["d"].eqNullSafe(paths["d"])
        & (valid["q"] == paths["q"])
        & valid["start_date"].eqNullSafe(paths["start_date"])
        & (paths["step"] <= valid["horizon_days"])
    )
    joined = valid.join(paths, cond, "inner").select(
        valid["request_id"],
        valid["symbol"],
        valid["unit"],
        valid["start_date"],
        valid["refresh"],
        paths["step"],
        paths["value"],
        paths["model"],
        paths["last_date"],
    )
    rated = fx.with_usd_try_rate(joined, fx_bars)
    return rated.select(
        "request_id",
        "symbol",
        F.col("step").cast("int").alias("step"),
        _request_date().alias("date"),
        "unit",
        units.in_unit_column(F.col("value"), F.col("unit"), F.col("rate")).alias("value"),
        "model",
        F.coalesce(F.col("refresh"), F.lit(False)).alias("refreshed"),
    )
