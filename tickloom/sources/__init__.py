"""Data sources and sinks: datasets, topics, Parquet tables and the serving database."""
