"""Replay a full schedule of analytics cycles in one query plan instead of one job per cycle.

A cycle reads the ticks in ``[started_at - lookback, started_at]``. Cycles run in order of ``started_at`` and then
``cycle_id``. Cycles with the same start time read the same ticks, so results are computed once per start time.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import latest
from tickloom.functions.time import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    micros,
    shift_time,
)
from tickloom.market.boards import (
    get_latest_changes,
    build_leaderboards,
    rank_top_movers,
)
from tickloom.market.metrics import METRIC_TABLE_COLUMNS, MetricsConfig
from tickloom.market.ticks import LOOKBACK, TICK_ORDER, price_series, readable_ticks
from tickloom.operators.joins import join_intervals
from tickloom.operators.series import (
    Series,
    series_row_number,
    running_max,
    running_sum,
)
from tickloom.operators.skew import apply_per_series
from tickloom.sources.workspace import materialize

CYCLE_INTERVAL = timedelta(minutes=6)
CYCLE_ORDER = ("started_at", "cycle_id")
CANDIDATE_LOOKBACK_MINUTES = (5, 6, 7, 8, 10, 15)


def join_to_cycles(
    df: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Join each row to every cycle whose lookback window contains its ``timestamp``."""
    bounds = shift_time("started_at", -lookback), F.col("started_at")
    return join_intervals(
        df, cycles, "timestamp", bounds, slot=max(lookback / 4, MINUTE)
    )


def compute_cycle_metrics(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the rows each cycle appends. A tick in two lookback windows appears twice, with each cycle's metrics."""
    return _apply_per_cycle(ticks, cycles, lookback, MetricsConfig().over).select(
        "cycle_id", *METRIC_TABLE_COLUMNS
    )


def compute_first_seen_metrics(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return one metric row per coin and timestamp, keeping the last row from the first cycle that read it."""
    metrics = MetricsConfig()

    def with_previous_start(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_start", F.lag("started_at").over(window))

    def with_next_time(df: DataFrame, window: WindowSpec) -> DataFrame:
        return metrics.derive(
            df.withColumn("next_time", F.lead("timestamp").over(window)), window
        )

    def compute_metrics(series: Series) -> DataFrame:
        return series.with_neighbours(with_next_time, before=metrics.reach, after=1)

    starts = cycles.groupBy("started_at").agg(F.min("cycle_id").alias("cycle_id"))
    starts = materialize(
        _build_cycle_series(starts).with_neighbours(with_previous_start, before=1)
    )
    cycle_metrics = _apply_per_cycle(ticks, starts, lookback, compute_metrics)
    is_unseen = F.col("previous_start").isNull() | (
        F.col("timestamp") > F.col("previous_start")
    )
    is_last = ~F.col("timestamp").eqNullSafe(F.col("next_time"))
    return cycle_metrics.where(is_unseen & is_last).select(
        "cycle_id", *METRIC_TABLE_COLUMNS
    )


def compute_lookback_counts(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count the ticks, coins and coins with enough ticks to rank in each cycle, and flag empty cycles as skipped."""
    per_coin = (
        join_to_cycles(price_series(ticks), _starts(cycles), lookback)
        .groupBy("started_at", "id")
        .count()
    )
    counts = per_coin.groupBy("started_at").agg(
        F.sum("count").alias("tick_count"),
        F.count("*").alias("coin_count"),
        F.count_if(F.col("count") > MetricsConfig.long_lag).alias("warm_coin_count"),
    )
    filled = cycles.join(counts, "started_at", "left").fillna(0)
    return filled.select(
        "cycle_id", *counts.columns, (F.col("tick_count") == 0).alias("skipped")
    )


def compute_warm_up_losses(
    ticks: DataFrame,
    cycles: DataFrame,
    lookback: timedelta = LOOKBACK,
    lag: int = MetricsConfig.long_lag,
) -> DataFrame:
    """Count the results each cycle loses by truncating every series to its lookback window.

    ``blank_rows`` counts rows that have a predecessor ``lag`` rows back in the full history but not in the cycle.
    ``unranked_coins`` counts coins excluded from the leaderboards because this applies to their last row.
    """
    timestamps = ticks.select("id", "timestamp")
    history = apply_per_series(
        timestamps, ["id"], ["timestamp"], Series.numbered, prepare=readable_ticks
    )
    per_coin = (
        join_to_cycles(history, _starts(cycles), lookback)
        .groupBy("started_at", "id")
        .agg(F.count("*").alias("seen"), (F.min("place") - 1).alias("earlier"))
    )
    window_count = F.col("seen")
    prior_count = F.col("earlier")
    blank_count = F.least(window_count, F.lit(lag)) - F.least(
        window_count, F.greatest(lag - prior_count, F.lit(0))
    )
    losses = per_coin.groupBy("started_at").agg(
        F.sum(window_count).alias("row_count"),
        F.sum(blank_count).alias("blank_rows"),
        F.count("*").alias("coin_count"),
        F.count_if((window_count <= lag) & (window_count + prior_count > lag)).alias(
            "unranked_coins"
        ),
    )
    return (
        cycles.join(losses, "started_at", "left")
        .fillna(0)
        .select("cycle_id", *losses.columns)
    )


def compute_schedule_coverage(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count, per hour, the ticks read by zero, one or multiple cycles, and the extra rows caused by overlap."""
    # The number of cycles covering a timestamp is a running sum of +1 where a lookback opens and -1 after it closes.
    open_event = F.struct(
        shift_time("started_at", -lookback).alias("timestamp"), F.lit(1).alias("step")
    )
    close_event = F.struct(
        shift_time("started_at", MICROSECOND).alias("timestamp"),
        F.lit(-1).alias("step"),
    )
    tick_events = price_series(ticks).select("timestamp", F.lit(0).alias("step"))
    per_timestamp = (
        tick_events.unionByName(
            cycles.select(F.inline(F.array(open_event, close_event)))
        )
        .groupBy("timestamp")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") == 0).alias("ticks"))
    )
    series = Series.by_time(materialize(per_timestamp), [], ["timestamp"], HOUR)
    coverage = (
        series.with_totals(views=running_sum(F.col("step")))
        .to_frame()
        .where(F.col("ticks") > 0)
    )
    cycle_count = F.col("views")
    tick_count = F.col("ticks")
    return coverage.groupBy(floor_time("timestamp", HOUR).alias("hour_start")).agg(
        F.sum(F.when(cycle_count == 0, tick_count).otherwise(0)).alias("missed_ticks"),
        F.sum(F.when(cycle_count == 1, tick_count).otherwise(0)).alias("once_ticks"),
        F.sum(F.when(cycle_count > 1, tick_count).otherwise(0)).alias("repeated_ticks"),
        F.sum(F.greatest(cycle_count - 1, F.lit(0)) * tick_count).alias("surplus_rows"),
    )


def evaluate_lookbacks(
    ticks: DataFrame,
    cycles: DataFrame,
    minutes: Sequence[int] = CANDIDATE_LOOKBACK_MINUTES,
) -> DataFrame:
    """Count the missed ticks, surplus rows and rankable coins the schedule would produce with each lookback.

    ``warm_coin_count`` is summed across cycles. Ticks are joined to cycles only once, using the longest lookback.
    """
    prices = price_series(ticks)
    max_lookback = max(minutes) * MINUTE
    age = F.unix_micros("started_at") - F.unix_micros("timestamp")

    def aggregate_per_lookback(aggregate: Callable[[int], Column]) -> Column:
        """Apply ``aggregate`` to each lookback in microseconds, returning an array of ``(lookback_minutes, value)``."""
        structs = [
            F.struct(F.lit(candidate), aggregate(micros(candidate * MINUTE)))
            for candidate in minutes
        ]
        return F.array(
            *(
                struct.cast("struct<lookback_minutes: int, value: bigint>")
                for struct in structs
            )
        ).alias("trials")

    by_cycle_and_coin = join_to_cycles(prices, cycles, max_lookback).groupBy(
        "cycle_id", "id"
    )
    is_warmed_up = F.col("value") > MetricsConfig.long_lag
    appended_counts = (
        by_cycle_and_coin.agg(
            aggregate_per_lookback(lambda max_age: F.count_if(age <= max_age))
        )
        .select(F.inline("trials"))
        .groupBy("lookback_minutes")
        .agg(
            F.sum("value").alias("appended_rows"),
            F.count_if(is_warmed_up).alias("warm_coin_count"),
        )
    )

    # A timestamp is covered if it falls within the lookback window of the next cycle.
    tick_counts = materialize(prices.groupBy("timestamp").count())
    min_ages = (
        join_to_cycles(tick_counts, _starts(cycles), max_lookback)
        .groupBy("timestamp")
        .agg(F.min(age).alias("age"))
    )
    covered_counts = aggregate_per_lookback(
        lambda max_age: F.sum(
            F.when(F.col("age") <= max_age, F.col("count")).otherwise(0)
        )
    )
    totals = tick_counts.join(min_ages, "timestamp", "left").agg(
        F.sum("count").alias("stored"), covered_counts
    )
    coverage = totals.where(F.col("stored") > 0).select("stored", F.inline("trials"))
    return (
        coverage.join(appended_counts, "lookback_minutes", "left")
        .fillna(0)
        .select(
            "lookback_minutes",
            "appended_rows",
            (F.col("stored") - F.col("value")).alias("missed_ticks"),
            (F.col("appended_rows") - F.col("value")).alias("surplus_rows"),
            "warm_coin_count",
        )
    )


def build_leaderboard_history(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return both leaderboards as of each cycle. A cycle without ticks carries forward those of ``source_cycle_id``."""
    changes = materialize(
        get_latest_changes(
            join_to_cycles(price_series(ticks), _starts(cycles), lookback),
            ["started_at"],
        )
    )
    active_starts = changes.select(
        "started_at", F.lit(True).alias("has_ticks")
    ).distinct()
    last_active_cycle = running_max(F.when(F.col("has_ticks"), F.struct(*CYCLE_ORDER)))
    source_cycles = (
        _build_cycle_series(cycles.join(active_starts, "started_at", "left"))
        .with_totals(source=last_active_cycle)
        .to_frame()
        .select(
            "cycle_id",
            "source.started_at",
            F.col("source.cycle_id").alias("source_cycle_id"),
        )
    )
    snapshots = source_cycles.join(
        rank_top_movers(changes, ["started_at"]), "started_at"
    )
    return snapshots.select(
        "cycle_id", "board", "rank", "id", "symbol", "source_cycle_id"
    )


def compute_board_tenure(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the number of cycles listed, best rank and longest consecutive streak per leaderboard and coin."""
    numbered_cycles = (
        _build_cycle_series(cycles).with_totals(turn=series_row_number()).to_frame()
    )
    entries = materialize(
        _build_leaderboards_per_start(ticks, cycles, lookback).join(
            numbered_cycles, "started_at"
        )
    )

    # A struct join key is never null, so rows with a null id are preserved in the joins between blocks.
    keyed_entries = entries.select(
        F.struct("board", "id").alias("holder"), *CYCLE_ORDER, "turn", "rank"
    )
    numbered_entries = (
        Series.by_time(keyed_entries, ["holder"], CYCLE_ORDER, DAY)
        .with_totals(visit=series_row_number())
        .to_frame()
    )
    streaks = numbered_entries.groupBy("holder", F.col("turn") - F.col("visit")).agg(
        F.count("*").alias("length"), F.min("rank").alias("rank")
    )
    return streaks.groupBy("holder.board", "holder.id").agg(
        F.sum("length").alias("cycle_count"),
        F.min("rank").alias("best_rank"),
        F.max("length").alias("longest_streak"),
    )


def compute_forward_returns(
    ticks: DataFrame,
    cycles: DataFrame,
    lookback: timedelta = LOOKBACK,
    horizon: timedelta = CYCLE_INTERVAL,
) -> DataFrame:
    """Return each leaderboard entry's listed price, its last price within the next ``horizon``, and their ratio."""
    entry_keys = ["started_at", "board", "rank"]
    leaderboards = _build_leaderboards_per_start(ticks, cycles, lookback)
    entries = materialize(
        leaderboards.select(*entry_keys, "id", F.col("price").alias("entry_price"))
    )
    forward_prices = join_intervals(
        price_series(ticks.where((F.col("price") > 0) & ~F.isnan("price"))),
        entries.select(*entry_keys, "id"),
        "timestamp",
        (shift_time("started_at", MICROSECOND), shift_time("started_at", horizon)),
        slot=horizon,
        keys=["id"],
    )
    exits = forward_prices.groupBy(*entry_keys).agg(latest("price").alias("exit_price"))
    outcomes = entries.join(exits, entry_keys, "left").join(cycles, "started_at")
    growth = F.try_divide("exit_price", "entry_price").alias("growth")
    return outcomes.select(
        "cycle_id", "board", "rank", "id", "entry_price", "exit_price", growth
    )


def _apply_per_cycle(
    ticks: DataFrame,
    cycles: DataFrame,
    lookback: timedelta,
    compute: Callable[[Series], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to each coin's price series within each cycle's lookback window."""

    def build_cycle_prices(raw_ticks: DataFrame) -> DataFrame:
        return join_to_cycles(price_series(raw_ticks), cycles, lookback).drop(
            "started_at"
        )

    return apply_per_series(
        ticks, ["cycle_id", "id"], TICK_ORDER, compute, prepare=build_cycle_prices
    )


def _starts(cycles: DataFrame) -> DataFrame:
    return cycles.select("started_at").distinct()


def _build_cycle_series(cycles: DataFrame) -> Series:
    return Series.by_time(cycles, [], CYCLE_ORDER, DAY)


def _build_leaderboards_per_start(
    ticks: DataFrame, cycles: DataFrame, lookback: timedelta
) -> DataFrame:
    return build_leaderboards(
        join_to_cycles(price_series(ticks), _starts(cycles), lookback), ["started_at"]
    )
