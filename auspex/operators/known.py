"""What was known at a given time: daily bars as they stood when a request came in.

Quotes land late and are revised, so a past answer can only be explained with the bars of its own
time. They aren't rebuilt for each request. A quote matters from the first request of its symbol after
it landed, so deliveries are dated by that request, and those replaced before anyone asked drop out.
What is left are changes of daily sums, most of them at a symbol's first request. They are replayed
once per symbol; each request reads the latest state.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auspex.operators.quotes import counted_rows, left_join_reusing
from auspex.session import apply_per_group
from auspex.sources import storage

VALUES = ("close", "adj_close")


def with_nearest_time(rows: DataFrame, time: str, marks: DataFrame, name: str, later: bool, times: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the first time of the row's symbol in ``marks`` (columns symbol and ``name``) at or
    after the row's ``time``, or with ``later`` false the last at or before it. NULL if there is none.

    Times are ordered within each day, and days by their first or last mark, so that a symbol with
    very many rows is spread over its days. ``times`` has the symbols and times of all rows, if they are
    cheaper to read from another table."""
    pick, order = (F.min, F.desc) if later else (F.max, F.asc)
    dated = marks.select("symbol", F.col(name).alias(time), name, F.lit(True).alias("_mark"))
    with_marks = lambda table: table.unionByName(dated, allowMissingColumns=True).withColumn("_day", F.to_date(time))
    near = pick(name).over(Window.partitionBy("symbol", "_day").orderBy(order(time)))
    days = with_marks((rows if times is None else times).select("symbol", time))
    of_day = days.groupBy("symbol", "_day").agg(pick(name).alias("_of_day"))
    beyond = Window.partitionBy("symbol").orderBy(order("_day")).rowsBetween(Window.unboundedPreceding, -1)
    of_day = of_day.select("symbol", "_day", pick("_of_day").over(beyond).alias("_beyond"))
    # The window has placed the rows by the columns of this join, so only the days move.
    found = with_marks(rows).withColumn("_near", near).where("_mark IS NULL").join(of_day, ["symbol", "_day"], "left")
    return found.withColumn(name, F.coalesce("_near", "_beyond")).select(*rows.columns, name)


def daily_changes(quotes: DataFrame, asked: DataFrame) -> DataFrame:
    """How the counted rows of every feed and day changed from one request to the next: symbol, source,
    date, asked_at, and changes of the sums and numbers of closes. ``asked`` has distinct pairs of
    symbol and asked_at; quotes that landed after the last of them don't count."""

    def seen(rows: DataFrame) -> DataFrame:
        dated = with_nearest_time(rows, "received_at", asked, "asked_at", later=True, times=quotes)
        # All steps below work within a feed's day, so the rows move once for all of them.
        return dated.where("asked_at IS NOT NULL").repartition("symbol", "source", "local_date")

    # Dated only after identical rows are dropped: the daily bars begin with the same step, so Spark runs it once.
    counted = counted_rows(quotes, "symbol", ("local_date", "asked_at"), seen)
    bar = ("symbol", "source", "local_ts", "local_date")
    state, before = Window.partitionBy(*bar, "asked_at"), Window.partitionBy(*bar).orderBy("asked_at")
    sums = {f"{kind}_{c}": f(c).over(state) for c in VALUES for kind, f in (("sum", F.sum), ("n", F.count))}
    states = counted.select(*bar, "asked_at", *[total.alias(name) for name, total in sums.items()])
    # All rows of a state have its sums. The first of them comes right after the state before.
    first = ~F.lag("asked_at").over(before).eqNullSafe(F.col("asked_at"))
    change = lambda c: F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.lag(c).over(before), F.lit(0))
    changes = states.select(*bar, "asked_at", first.alias("_first"), *[change(c).alias(c) for c in sums]).where("_first")
    return changes.groupBy("symbol", "source", F.col("local_date").alias("date"), "asked_at").agg(*[F.sum(c).alias(c) for c in sums])


def _last_bars(changes: pd.DataFrame) -> pd.DataFrame:
    """One symbol's last bar at each time of a change."""
    changes = changes.sort_values(["asked_at", "date", "source"], ignore_index=True)
    dates, day = np.unique(changes["date"].to_numpy("datetime64[D]"), return_inverse=True)
    feed, feeds = pd.factorize(changes["source"], use_na_sentinel=False)
    sums, counts = np.zeros((2, len(feeds), len(dates))), np.zeros((2, len(feeds), len(dates)), np.int64)
    by_sum, by_count = (changes[[f"{kind}_{c}" for c in VALUES]].to_numpy().T for kind in ("sum", "n"))
    closes, last, found = np.zeros(len(feeds), np.int64), -1, []
    for at, rows in changes.groupby("asked_at").indices.items():
        where = slice(None), feed[rows], day[rows]
        sums[where] += by_sum[:, rows]
        counts[where] += by_count[:, rows].astype(np.int64)
        np.add.at(closes, feed[rows], by_count[0, rows].astype(np.int64))
        last = max(last, day[rows].max())
        # A feed without any close gives its adjusted one; a day without a value has the one before.
        column, each, known = np.where(closes > 0, 0, 1), np.arange(len(feeds)), last
        while known >= 0 and not counts[column, each, known].any():
            known -= 1
        given = counts[column, each, known] > 0
        close = sums[column, each, known][given].sum() / counts[column, each, known].sum() if known >= 0 else None
        found.append((changes["symbol"][0], at, dates[last].item(), close))
    return pd.DataFrame(found, columns=["symbol", "asked_at", "known_date", "known_close"])


def request_data_audit(valid: DataFrame, quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """For every valid request, its symbol's last bar as known when it was submitted, how many days old
    that was, and the close of that date in ``bars``, the bars over all quotes.

    Quotes that land later change ``current_close`` only. A request before the symbol's first quote
    has NULL in all four columns."""
    requests = valid.select("request_id", "symbol", "requested_at")
    asked = requests.select("symbol", F.col("requested_at").alias("asked_at")).where("asked_at IS NOT NULL").distinct()
    schema = "symbol string, asked_at timestamp_ntz, known_date date, known_close double"
    states = apply_per_group(daily_changes(quotes, asked), ["symbol"], _last_bars, schema)
    closes = bars.select("symbol", F.col("date").alias("known_date"), F.col("close").alias("current_close"))
    # Read three times below, and no more rows than requests: stored, so that bars and changes are worked out once.
    storage.checkpoint_dir(valid.sparkSession)
    states = left_join_reusing(states, closes, ["symbol", "known_date"]).checkpoint(eager=True)
    dated = with_nearest_time(requests, "requested_at", states.select("symbol", "asked_at"), "asked_at", later=False)
    return dated.join(states, ["symbol", "asked_at"], "left").select(
        "request_id",
        "symbol",
        "known_date",
        "known_close",
        F.datediff(F.to_date("requested_at"), "known_date").alias("days_old"),
        "current_close",
    )
