"""Zigzag swing detection: alternating peaks and troughs, each confirmed by a reversal of a given size.

Detection is a sequential scan whose state (the direction and current extreme) depends on the full history. Two
properties allow it to run on short, independent segments (legs) with exactly the same result as a single scan:

* The first time the price clearly exceeds the reversal threshold above its block's low, the state is rising with that
  point as the extreme, regardless of earlier data. This matches the initial state, so a new leg can start there.
* Until the price reaches the reversal threshold above its block's low, only new block highs and lows can change the
  state. Pruning the other points keeps legs short for pegged coins and coins with stale prices.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.market.ticks import build_point_history, to_point_series
from tickloom.operators.series import Series, series_row_number, running_max
from tickloom.operators.walks import flat_map_sorted_groups
from tickloom.sources.workspace import materialize

_FIRST_LEG = -(2**62)
_SAFETY_MARGIN = 1 + 1e-9


def detect_swings(ticks: DataFrame, reversal: float = 0.01) -> DataFrame:
    """Return each coin's confirmed peaks and troughs, numbered in time order.

    The scan starts in the rising state. The final, unconfirmed extreme is omitted.
    """
    fall_factor = 1 - reversal
    rise_factor = 1 + reversal

    def find_confirmed_extremes(
        points: Iterator[tuple[int, float]],
    ) -> Iterator[tuple[str, int, float, int]]:
        is_rising = True
        extreme_at, extreme_price = next(points)
        for timestamp, price in points:
            if (
                price < extreme_price * fall_factor
                if is_rising
                else price > extreme_price * rise_factor
            ):
                yield (
                    "peak" if is_rising else "trough"
                ), extreme_at, extreme_price, timestamp
                is_rising = not is_rising
                extreme_at, extreme_price = timestamp, price
            elif price > extreme_price if is_rising else price < extreme_price:
                extreme_at, extreme_price = timestamp, price

    history = build_point_history(ticks)
    extremes = flat_map_sorted_groups(
        _split_into_legs(history, fall_factor, rise_factor),
        ["id", "leg"],
        ["moment", "price"],
        find_confirmed_extremes,
        "kind string, timestamp bigint, price double, confirmed_at bigint",
        history.row_count,
    )
    swings = materialize(
        extremes.withColumns(
            {name: F.timestamp_micros(name) for name in ("timestamp", "confirmed_at")}
        )
    )
    numbered = (
        to_point_series(swings).with_totals(swing_no=series_row_number()).to_frame()
    )
    return numbered.select(
        "id", "swing_no", "kind", "timestamp", "price", "confirmed_at"
    )


def _split_into_legs(
    points: Series, fall_factor: float, rise_factor: float
) -> DataFrame:
    """Assign a ``leg`` to each point that can affect the scan state. Boundary points belong to both adjacent legs."""
    series = points.with_columns(moment=F.unix_micros("timestamp"))
    preceding_window = series.block_window.rowsBetween(Window.unboundedPreceding, -1)
    price = F.col("price")
    low = F.col("low")
    high = F.col("high")
    ratio_to_low = price / low
    prune_threshold = rise_factor / _SAFETY_MARGIN
    split_threshold = _SAFETY_MARGIN / fall_factor

    # Start a new leg at the first point in each block that exceeds split_threshold, which guarantees a rising state.
    series = series.with_columns(
        low=F.min(price).over(preceding_window),
        high=F.max(price).over(preceding_window),
    )
    series = series.with_columns(
        climbed=F.coalesce(F.max(ratio_to_low).over(preceding_window), F.lit(0.0))
    )
    series = series.with_columns(
        opens=F.when(
            (ratio_to_low > split_threshold) & (F.col("climbed") <= split_threshold),
            F.col("moment"),
        )
    )
    segmented = series.with_totals(
        leg=running_max(F.col("opens"), inclusive=False)
    ).to_frame()

    can_affect_state = (
        low.isNull()
        | (price < low)
        | (price > high)
        | (F.greatest(ratio_to_low, "climbed") > prune_threshold)
    )
    legs = F.array(F.coalesce("leg", F.lit(_FIRST_LEG)), "opens")
    return (
        segmented.where(can_affect_state)
        .select("id", F.explode(legs).alias("leg"), "moment", "price")
        .dropna()
    )
