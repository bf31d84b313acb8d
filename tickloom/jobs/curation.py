"""Split the raw tick table into valid ticks for metrics and a quarantine table with rejection reasons."""

import logging
import string
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import prevent_inlining
from tickloom.functions.numbers import is_finite_positive
from tickloom.functions.time import parse_time
from tickloom.market.quality import SpikeRule
from tickloom.market.ticks import LOOKBACK
from tickloom.operators.series import Series, running_sum, series_sum
from tickloom.operators.skew import apply_per_series
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.outputs import replace_table
from tickloom.sources.workspace import materialize

log = logging.getLogger(__name__)

_VERDICTS = ("bad_time", "no_id", "bad_price", "untimely", "spike", "repeat", "kept")

# The columns after time and price are only tie-breakers that make deduplication deterministic.
_SORT_COLUMNS = ["time", "price", *(name for name in TICK_COLUMNS if name != "price")]


class Curated(NamedTuple):
    """The two tables written by ``curate`` and the tick count per verdict."""

    ticks: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def curate(
    ticks: DataFrame,
    output_dir: str,
    max_age: timedelta = LOOKBACK,
    spike_rule: SpikeRule = SpikeRule(),
) -> Curated:
    """Validate ticks and overwrite the ``ticks`` and ``quarantine`` tables under ``output_dir``.

    ``ticks`` holds cleaned rows for analytics cycles. ``quarantine`` holds raw rejected rows with their ``verdict``.
    """
    observation = Observation()
    is_valid = F.col("verdict") == "kept"
    counts = (F.count_if(F.col("verdict") == name).alias(name) for name in _VERDICTS)
    validated = materialize(
        validate_ticks(ticks, max_age, spike_rule).observe(observation, *counts)
    )
    cleaned = validated.where(is_valid).withColumns(
        {"timestamp": F.col("time"), "id": F.col("coin")}
    )
    result = Curated(
        replace_table(cleaned.select(*TICK_COLUMNS), output_dir, "ticks", by_date=True),
        replace_table(
            validated.where(~is_valid).select(*TICK_COLUMNS, "verdict"),
            output_dir,
            "quarantine",
        ),
        {name: count for name, count in sorted(observation.get.items()) if count},
    )
    log.info("Curated %d ticks: %s", sum(result.counts.values()), result.counts)
    return result


def with_normalized_key(ticks: DataFrame) -> DataFrame:
    """Add ``time`` (the parsed timestamp) and ``coin`` (the trimmed, lowercased ID). Either may be null."""
    coin = F.nullif(
        F.translate(F.trim("id"), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )
    return ticks.select(
        "*",
        prevent_inlining(parse_time(F.col("timestamp"))).alias("time"),
        coin.alias("coin"),
    )


def validate_ticks(
    ticks: DataFrame, max_age: timedelta = LOOKBACK, spike_rule: SpikeRule = SpikeRule()
) -> DataFrame:
    """Add the normalized key and a ``verdict`` to every tick. Each rule only sees ticks that passed the earlier ones.

    The rules are ``bad_time``, ``no_id``, ``bad_price``, ``untimely`` (the provider timestamp differs by more than
    ``max_age``), ``spike`` and ``repeat`` (deduplication by coin and time, keeping the highest price). Ticks that
    pass all rules are marked ``kept``.
    """
    age = F.unix_seconds("time") - F.unix_seconds(parse_time(F.col("last_updated")))
    row_error = (
        F.when(F.col("time").isNull(), "bad_time")
        .when(F.col("coin").isNull(), "no_id")
        .when(F.col("price").isNull() | ~is_finite_positive("price"), "bad_price")
        .when(F.abs(age) > max_age.total_seconds(), "untimely")
    )

    def apply_row_checks(df: DataFrame) -> DataFrame:
        return with_normalized_key(df).withColumn("fault", row_error)

    def flag_spikes(series: Series) -> DataFrame:
        verdict = F.coalesce("fault", F.when(spike_rule.is_spike, "spike"))
        return (
            spike_rule.rate(series)
            .withColumn("verdict", verdict)
            .drop("local_median", "ratio")
        )

    def apply_series_checks(series: Series) -> DataFrame:
        # Invalid ticks are shuffled with their coin but form separate series, so they stay out of valid ticks' windows.
        return _flag_duplicates(series.split_by("fault").through(flag_spikes)).drop(
            "fault"
        )

    return apply_per_series(
        ticks.select(*TICK_COLUMNS),
        ["coin"],
        _SORT_COLUMNS,
        apply_series_checks,
        prepare=apply_row_checks,
    )


def _flag_duplicates(series: Series) -> DataFrame:
    """Among ticks with the same timestamp and no verdict yet, mark the last as ``kept`` and the rest as ``repeat``."""

    def fill_verdict(df: DataFrame, is_duplicate: Column) -> DataFrame:
        return df.withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_duplicate, "repeat").otherwise("kept")),
        )

    def flag_with_lead(df: DataFrame, window: WindowSpec) -> DataFrame:
        return fill_verdict(df, F.lead("time").over(window) == F.col("time"))

    # When a series is split into blocks, ticks with the same timestamp can span many of them.
    if series.is_cut:
        return series.split_by("verdict").with_neighbours(flag_with_lead, after=1)

    # Otherwise they are already co-located and sorted, so counting them needs no extra shuffle or sort.
    is_candidate = F.isnull("verdict").cast("int")
    ranked = (
        series.split_by("time")
        .with_totals(place=running_sum(is_candidate), size=series_sum(is_candidate))
        .to_frame()
    )
    return fill_verdict(ranked, F.col("place") < F.col("size")).drop("place", "size")
