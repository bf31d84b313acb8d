"""Coin reference data: latest quote, current symbol and symbol history."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.market.ticks import (
    TICK_ORDER,
    filter_identified_ticks,
    to_point_series,
    readable_ticks,
)
from tickloom.operators.series import series_row_number, running_max, series_sum
from tickloom.operators.skew import join_salted
from tickloom.sources.workspace import materialize


def get_latest_ticks(ticks: DataFrame) -> DataFrame:
    """Return each id's latest readable tick with all columns. Ties are broken by price, symbol, then other columns."""
    sort_cols = [
        *TICK_ORDER,
        *(name for name in ticks.columns if name not in (*TICK_ORDER, "id")),
    ]
    recency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(*map(F.desc, sort_cols))
    )
    return (
        readable_ticks(ticks)
        .withColumn("age", recency_rank)
        .where(F.col("age") == 1)
        .drop("age")
    )


def summarize_stored_ticks(ticks: DataFrame) -> DataFrame:
    """Compute reconciliation stats per id, including unreadable ticks. Two loads of the same messages must match."""
    return ticks.groupBy("id").agg(
        F.count("*").alias("tick_count"),
        F.count_distinct("timestamp").alias("poll_count"),
        F.count("price").alias("priced_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def build_symbol_history(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one ``version`` per consecutive run of a coin's symbol, valid until the next."""
    symbol_ticks = filter_identified_ticks(ticks.where(F.col("symbol").isNotNull()))
    symbols = to_point_series(
        symbol_ticks.groupBy("id", "timestamp").agg(F.max("symbol").alias("symbol")),
        ticks.count(),
    )
    numbered = symbols.with_totals(
        place=series_row_number(),
        size=series_sum(F.lit(1)),
        previous=running_max(F.struct("timestamp", "symbol"), inclusive=False),
    ).to_frame()
    changes = materialize(
        numbered.where(~F.col("symbol").eqNullSafe(F.col("previous.symbol"))).drop(
            "previous"
        )
    )

    def add_period_end(df: DataFrame, window: WindowSpec) -> DataFrame:
        end_row = F.coalesce(F.lead("place").over(window), F.col("size") + 1)
        return df.withColumns(
            {
                "valid_to": F.lead("timestamp").over(window),
                "time_count": end_row - F.col("place"),
            }
        )

    periods = (
        to_point_series(changes)
        .with_totals(version=series_row_number())
        .with_neighbours(add_period_end, after=1)
    )
    return periods.select(
        "id",
        F.col("version").cast("int"),
        "symbol",
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        "time_count",
    )


def summarize_coins(ticks: DataFrame) -> DataFrame:
    """Return each coin's first and last seen timestamps, latest non-null symbol and latest positive market cap."""
    symbol = F.col("symbol")
    market_cap = F.col("market_cap")
    return (
        filter_identified_ticks(ticks)
        .groupBy("id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.max(F.when(symbol.isNotNull(), F.struct("timestamp", symbol)))[
                "symbol"
            ].alias("symbol"),
            F.max(F.when(market_cap > 0, F.struct("timestamp", market_cap)))[
                "market_cap"
            ].alias("market_cap"),
        )
    )


def build_coin_directory(ticks: DataFrame) -> DataFrame:
    """Extend ``summarize_coins`` with each symbol's coin count and its primary coin, the largest by market cap."""
    coins = materialize(summarize_coins(ticks))
    largest_first = F.struct((-F.coalesce("market_cap", F.lit(0))).alias("size"), "id")
    symbol_stats = coins.groupBy("symbol").agg(
        F.count("*").alias("sharing_count"),
        F.min(largest_first)["id"].alias("primary_id"),
    )
    joined = join_salted(coins, symbol_stats, "symbol", spread_by="id", how="left")
    return joined.select(*coins.columns, "sharing_count", "primary_id")
