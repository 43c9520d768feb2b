"""Analytics for an online shop's order feed, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
