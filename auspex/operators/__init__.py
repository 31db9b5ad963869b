"""DataFrame-to-DataFrame operators: quote cleaning, daily bars, indicators, reports,
conversion and forecasting."""
