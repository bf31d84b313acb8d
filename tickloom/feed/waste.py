"""Detect redundant work in the feed: refetched quotes, duplicate messages and already ingested messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feed.responses import THROTTLED_STATUS, validate_responses
from tickloom.feed.wire import audit_messages, extract_ticks
from tickloom.operators.joins import join_null_safe
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.workspace import materialize

_OFFSET_COLUMNS = ["partition_id", "msg_offset"]


def summarize_duplicate_quotes(responses: DataFrame) -> DataFrame:
    """Return each poller's poll count, throttled poll count and duplicate quote rate.

    A quote is keyed by coin id and provider update time. A poller with many duplicates can poll less often.
    """
    coins = validate_responses(responses, ["id", "last_updated"]).select(
        "poller_id", "status", F.posexplode_outer("coins").alias("index", "coin")
    )
    is_first_in_poll = F.coalesce("index", F.lit(0)) == 0
    is_quote = F.col("id").isNotNull() & F.col("last_updated").isNotNull()
    quote_stats = coins.groupBy("poller_id", "coin.id", "coin.last_updated").agg(
        F.count_if(is_first_in_poll).alias("polls"),
        F.count_if(is_first_in_poll & (F.col("status") == THROTTLED_STATUS)).alias(
            "throttled"
        ),
        F.count("*").alias("fetches"),
    )
    poller_stats = quote_stats.groupBy("poller_id").agg(
        F.sum("polls").alias("poll_count"),
        F.sum("throttled").alias("throttled_polls"),
        F.sum(F.when(is_quote, F.col("fetches")).otherwise(0)).alias("fetched_quotes"),
        F.count_if(is_quote).alias("distinct_quotes"),
    )
    return poller_stats.withColumn(
        "repeat_share", 1 - F.try_divide("distinct_quotes", "fetched_quotes")
    )


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Return the first of each group of byte-identical messages, with the number of ticks its duplicates add."""
    non_empty_messages = audit_messages(messages).where(F.col("record_count") > 0)
    payload_stats = non_empty_messages.groupBy(
        F.unhex(F.sha2("value", 256)), "record_count"
    ).agg(
        F.min(F.struct("broker_time", *_OFFSET_COLUMNS)).alias("first"),
        F.max("broker_time").alias("last_broker_time"),
        F.count("*").alias("copies"),
    )
    return payload_stats.where(F.col("copies") > 1).select(
        "first.partition_id",
        "first.msg_offset",
        F.col("first.broker_time").alias("first_broker_time"),
        "last_broker_time",
        "copies",
        ((F.col("copies") - 1) * F.col("record_count")).alias("surplus_ticks"),
    )


def count_ingested_ticks(messages: DataFrame, ticks: DataFrame) -> DataFrame:
    """For each message with ticks, count those already in the tick table, matching on all nine columns.

    After a checkpoint is lost, this shows which messages can be ingested without creating duplicates.
    """
    message_ticks = materialize(extract_ticks(messages, keep=_OFFSET_COLUMNS))
    timestamps = materialize(message_ticks.select("timestamp").distinct())
    stored_ticks = (
        join_null_safe(ticks, timestamps, ["timestamp"], "left_semi")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    counts = (
        join_null_safe(message_ticks, stored_ticks, TICK_COLUMNS, "left")
        .groupBy(*_OFFSET_COLUMNS)
        .agg(
            F.count("*").alias("tick_count"), F.count("is_stored").alias("stored_count")
        )
    )
    stored_count = F.col("stored_count")
    status = (
        F.when(stored_count == 0, "new")
        .when(stored_count == F.col("tick_count"), "stored")
        .otherwise("partly")
    )
    return counts.withColumn("status", status)
