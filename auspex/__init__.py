"""auspex: price-series analytics and forecasting for many instruments at once, on Spark.

Landed quote feeds become gap-free daily bars; indicators, reports, unit and currency
conversion and forecasts are DataFrame-to-DataFrame operators over a long table keyed by
``(symbol, date)``. See ``README.md`` for the operator map.
"""

__version__ = "0.1.0"
