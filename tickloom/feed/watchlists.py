"""Parse comma-separated watchlists, trimming spaces and dropping empty and duplicate entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per poller with its coin ids in the ``watched`` array, which is null for a null watchlist."""
    entries = F.transform(F.split("ids", ","), lambda entry: F.trim(entry))
    return watchlists.select(
        "poller_id", F.array_distinct(F.array_remove(entries, "")).alias("watched")
    )


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return one row per poller and watched ``id``, with the watchlist length as ``list_size``."""
    return parse_watchlists(watchlists).select(
        "poller_id",
        F.array_size("watched").alias("list_size"),
        F.explode("watched").alias("id"),
    )
