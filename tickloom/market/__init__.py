"""Tick data analytics. Every function takes DataFrames and returns a DataFrame."""
