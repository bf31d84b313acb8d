"""Corrections for stored ticks that can be derived from the tick table alone."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import prevent_inlining
from tickloom.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    micros,
    parse_time,
    nearest_zone_offset,
)
from tickloom.market.ticks import filter_identified_ticks
from tickloom.sources.workspace import materialize

# Minimum and maximum UTC offsets of real time zones.
_UTC_OFFSET_BOUNDS = (-12 * HOUR, 14 * HOUR)


def repair_local_timestamps(
    ticks: DataFrame,
    freshness_bounds: tuple[timedelta, timedelta] = (-5 * SECOND, 90 * SECOND),
) -> DataFrame:
    """Return ticks timestamped in a poller's local time zone, with the zone offset and corrected UTC time.

    The provider's ``last_updated`` is always UTC, and a quote's age at poll time is normally within
    ``freshness_bounds``. If the age is only within bounds after subtracting a zone offset, the tick was timestamped in
    that zone. Stale quotes can match by coincidence, so quotes also observed at non-matching ages are excluded.
    """
    updated_at = prevent_inlining(parse_time(F.col("last_updated"))).alias("updated_at")
    age = F.unix_micros("timestamp") - F.unix_micros("updated_at")
    offset = nearest_zone_offset(age)
    observations = (
        filter_identified_ticks(ticks)
        .select("id", "timestamp", "price", updated_at)
        .withColumns(
            {
                "offset": offset,
                "is_fresh": (age - offset).between(*map(micros, freshness_bounds)),
            }
        )
    )
    candidates = materialize(
        observations.where((F.col("offset") != 0) | ~F.col("is_fresh"))
    )
    stale_quotes = (
        candidates.where(~F.col("is_fresh")).select("id", "updated_at").distinct()
    )
    shifted_ticks = candidates.where(
        F.col("is_fresh") & F.col("offset").between(*map(micros, _UTC_OFFSET_BOUNDS))
    )
    return shifted_ticks.join(stale_quotes, ["id", "updated_at"], "left_anti").select(
        "id",
        "timestamp",
        "price",
        (F.col("offset") / micros(MINUTE)).cast("int").alias("offset_minutes"),
        F.timestamp_micros(F.unix_micros("timestamp") - F.col("offset")).alias(
            "utc_time"
        ),
    )


def find_id_variants(ticks: DataFrame) -> DataFrame:
    """Map ids that differ only in case or surrounding spaces to their canonical (most frequent) spelling.

    Metrics match ids exactly, so each variant forms a separate series whose ticks are missing from the canonical one.
    Frequency ties are broken in favor of the trimmed, lowercase spelling.
    """
    counts = (
        ticks.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("*").alias("tick_count"))
    )
    normalized_ids = materialize(counts.withColumn("plain_id", F.lower(F.trim("id"))))
    canonical_id = F.min(
        F.struct(-F.col("tick_count"), F.col("id") != F.col("plain_id"), "id")
    )["id"]
    coins = normalized_ids.groupBy("plain_id").agg(
        canonical_id.alias("main_id"), F.sum("tick_count").alias("coin_ticks")
    )
    variants = normalized_ids.join(coins, "plain_id").where(
        F.col("id") != F.col("main_id")
    )
    return variants.select(
        "id",
        "main_id",
        "tick_count",
        (F.col("tick_count") / F.col("coin_ticks")).alias("share"),
    )
