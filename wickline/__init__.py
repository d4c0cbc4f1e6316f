"""Price series analytics on Spark: ticks, candles, indicators and next-bar direction models."""

__version__ = "0.1.0"
