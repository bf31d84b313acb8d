"""Coin co-movement: pairwise correlations, connected components, spanning forests and most correlated coins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.watchlists import parse_watchlists
from tickloom.functions.numbers import correlation
from tickloom.functions.time import HOUR, MINUTE, floor_micros, micros
from tickloom.market.ticks import compute_minute_returns
from tickloom.operators.graph import components, build_minimum_spanning_forest
from tickloom.operators.similarity import find_most_correlated
from tickloom.operators.skew import join_salted
from tickloom.sources.workspace import materialize

MIN_COMMON_MINUTES = 20

# Long watchlists are split into chunks of this size to distribute pair generation across tasks.
_WATCHLIST_CHUNK_SIZE = 128

# Approximate cost of processing one hour of one pair, measured in ordinary rows.
_ROWS_PER_PAIR_HOUR = 10


def build_hourly_vectors(returns: DataFrame, column: str) -> DataFrame:
    """Pack ``column`` into a 60-element ``values`` array per ``id`` and ``hour``, with nulls for missing minutes.

    Joins that replicate a coin across many watchlists or pairs then shuffle one row per hour instead of one per minute.
    """
    minute_micros = F.unix_micros("minute_start")
    hour = floor_micros(minute_micros, HOUR)
    by_minute = F.map_from_entries(
        F.collect_list(
            F.struct(((minute_micros - hour) / micros(MINUTE)).cast("int"), column)
        )
    )
    hourly = returns.groupBy("id", hour.alias("hour")).agg(by_minute.alias("values"))
    minutes = F.sequence(F.lit(0), F.lit(HOUR // MINUTE - 1))
    return hourly.withColumn(
        "values",
        F.transform(minutes, lambda minute: F.try_element_at("values", minute)),
    )


def compute_watchlist_correlations(
    ticks: DataFrame, watchlists: DataFrame, min_minutes: int = MIN_COMMON_MINUTES
) -> DataFrame:
    """Correlate minute returns for each pair of coins that share a watchlist and at least ``min_minutes`` minutes."""
    return _compute_pair_correlations(
        materialize(build_hourly_vectors(compute_minute_returns(ticks), "ret")),
        watchlists,
        min_minutes,
    )


def groups(
    ticks: DataFrame, watchlists: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Assign each coin with a return to its connected component in the graph of highly correlated watchlist pairs."""
    vectors = materialize(build_hourly_vectors(compute_minute_returns(ticks), "ret"))
    edges = _compute_pair_correlations(vectors, watchlists, MIN_COMMON_MINUTES).where(
        F.col("correlation") >= min_correlation
    )
    members = materialize(
        components(edges.select("id_a", "id_b").toDF("a", "b")).toDF("id", "root")
    )
    group_stats = members.groupBy("root").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    coins = (
        vectors.select("id")
        .distinct()
        .join(join_salted(members, group_stats, "root", spread_by="id"), "id", "left")
    )
    return coins.select(
        "id",
        F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def build_correlation_forest(
    ticks: DataFrame, watchlists: DataFrame, decimals: int = 4
) -> DataFrame:
    """Build the maximum spanning forest of the coin pairs that share a watchlist.

    Edges are weighted by correlation rounded to ``decimals`` places, with ties broken by id.
    """
    pairs = compute_watchlist_correlations(ticks, watchlists)
    forest = build_minimum_spanning_forest(
        pairs.select(-F.round("correlation", decimals), "id_a", "id_b").toDF(
            "cost", "a", "b"
        )
    )
    return forest.select("a", "b", 0.0 - F.col("cost")).toDF(
        "id_a", "id_b", "correlation"
    )


def find_most_correlated_coins(
    ticks: DataFrame, minutes: int = 15, min_distinct: int = 10, threshold: float = 0.95
) -> DataFrame:
    """Find each coin's most correlated peer per tumbling window of ``minutes``, among coins with no missing returns."""
    window = floor_micros(F.unix_micros("minute_start"), minutes * MINUTE)
    vectors = (
        compute_minute_returns(ticks)
        .groupBy(window.alias("group"), "id")
        .agg(
            F.sort_array(F.collect_list(F.struct("minute_start", "ret")))["ret"].alias(
                "vector"
            )
        )
        .where(
            (F.array_size("vector") == minutes)
            & (F.array_size(F.array_distinct("vector")) >= min_distinct)
        )
    )
    return find_most_correlated(vectors, threshold).select(
        F.timestamp_micros("group").alias("window_start"),
        "id",
        F.col("partner").alias("twin_id"),
        "correlation",
    )


def _compute_pair_correlations(
    vectors: DataFrame, watchlists: DataFrame, min_minutes: int
) -> DataFrame:
    """Compute watchlist correlations from the return vectors produced by ``build_hourly_vectors``."""
    # Join on the coin with fewer hours first, so a coin on every watchlist is only fetched for the hours a pair needs.
    pair_hours = materialize(_build_candidate_pairs(vectors, watchlists)).join(
        vectors.toDF("rarer", "hour", "x"), "rarer"
    )
    shared_hours = join_salted(
        pair_hours.withColumn("slot", F.struct(F.col("commoner").alias("id"), "hour")),
        vectors.select(
            F.struct("id", "hour").alias("slot"), F.col("values").alias("y")
        ),
        "slot",
        spread_by="rarer",
        fan_out=_ROWS_PER_PAIR_HOUR,
    )
    paired_returns = shared_hours.select(
        F.least("rarer", "commoner").alias("id_a"),
        F.greatest("rarer", "commoner").alias("id_b"),
        "list_count",
        F.inline(F.arrays_zip("x", "y")),
    )
    pairs = (
        paired_returns.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("id_a", "id_b", "list_count")
        .agg(
            F.count("*").alias("minute_count"),
            correlation("x", "y").alias("correlation"),
        )
    )
    valid_pairs = pairs.where(
        (F.col("minute_count") >= min_minutes) & F.col("correlation").isNotNull()
    )
    return valid_pairs.select(
        "id_a", "id_b", "minute_count", "correlation", "list_count"
    )


def _build_candidate_pairs(vectors: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the correlation candidates: distinct pairs of traded coins that share a watchlist.

    Identical watchlists are deduplicated and entries without returns are dropped before pairing.
    """
    distinct_watchlists = (
        parse_watchlists(watchlists)
        .groupBy(F.sort_array("watched").alias("watched"))
        .agg(F.min("poller_id").alias("list_id"), F.count("*").alias("pollers"))
    )
    coins = vectors.groupBy("id").agg(
        F.struct(F.count("*").alias("hours"), "id").alias("coin")
    )
    entries = distinct_watchlists.select(
        "list_id",
        "pollers",
        F.array_size("watched").alias("size"),
        F.posexplode("watched").alias("place", "id"),
    ).join(coins, "id")

    # Join each chunk to its full watchlist in a separate task. Within a pair, the coin with fewer hours comes first.
    chunk_start = F.col("place") - F.pmod("place", F.lit(_WATCHLIST_CHUNK_SIZE))
    all_chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(_WATCHLIST_CHUNK_SIZE))
    )
    left = entries.select("list_id", chunk_start.alias("stretch"), "pollers", "coin")
    right = entries.select(
        "list_id", all_chunk_starts.alias("stretch"), F.col("coin").alias("other")
    )
    return (
        left.join(right, ["list_id", "stretch"])
        .where(F.col("coin") < F.col("other"))
        .groupBy(F.col("coin.id").alias("rarer"), F.col("other.id").alias("commoner"))
        .agg(F.sum("pollers").alias("list_count"))
    )
