"""Tickloom: a market price feed and its analytics, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
