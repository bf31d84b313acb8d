"""Plan batched provider requests shared across all pollers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.watchlists import explode_watchlists
from tickloom.feed.wire import PAGE_SIZE
from tickloom.market.catalog import summarize_coins
from tickloom.operators.series import Series
from tickloom.operators.skew import apply_per_series
from tickloom.sources.workspace import materialize


def plan_batched_requests(
    watchlists: DataFrame, ticks: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Batch all watched coins into the fewest requests of ``page_size``, ordered by descending market cap, then id.

    Otherwise a popular coin is fetched once per poller that lists it, which triggers throttling and shortens the time
    span of every row-based metric. Coins without a stored tick sort last, with ``is_quoted`` false: each is either a
    new listing or an invalid entry.
    """
    watched = (
        explode_watchlists(watchlists)
        .groupBy("id")
        .agg(F.count("*").alias("watcher_count"))
    )
    quoted = summarize_coins(ticks).select(
        "id", "market_cap", F.lit(False).alias("is_unknown")
    )
    coins = watched.join(quoted, "id", "left").fillna({"is_unknown": True})
    with_sort_keys = coins.withColumns(
        {"market": F.lit("all"), "smallness": -F.coalesce("market_cap", F.lit(0))}
    )
    index = F.col("place") - 1
    return apply_per_series(
        materialize(with_sort_keys),
        ["market"],
        ["is_unknown", "smallness", "id"],
        Series.numbered,
    ).select(
        (F.floor(index / page_size) + 1).alias("page"),
        (index % page_size + 1).cast("int").alias("position"),
        "id",
        "market_cap",
        "watcher_count",
        (~F.col("is_unknown")).alias("is_quoted"),
    )
