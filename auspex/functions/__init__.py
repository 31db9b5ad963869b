"""Column-level building blocks: time parsing, numeric helpers, units and formatting."""
