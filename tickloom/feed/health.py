"""Feed health checks: outages, offset gaps, missing coins, schema drift and clock skew."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.feed.responses import (
    THROTTLED_STATUS,
    accepted_polls,
    is_accepted,
    validate_responses,
)
from tickloom.feed.watchlists import explode_watchlists
from tickloom.feed.wire import read_envelopes
from tickloom.functions.documents import (
    decode_json_key,
    json_value_type,
    json_entries,
    parse_untyped_objects,
)
from tickloom.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    micros,
    nearest_zone_offset,
)
from tickloom.market.ticks import LOOKBACK, readable_ticks
from tickloom.operators.series import Series, running_sum
from tickloom.operators.skew import apply_per_series
from tickloom.schemas import COIN_FIELDS
from tickloom.sources.workspace import materialize

_OFFSETS_PER_BLOCK_BITS = 16


def find_outages(responses: DataFrame) -> DataFrame:
    """Return one row per run of a poller's consecutive failed polls, with the time of the next accepted poll."""
    polls = validate_responses(responses, ["id"]).select(
        "poller_id",
        "fetched_at",
        "response_id",
        "status",
        is_accepted().alias("accepted"),
    )
    is_failed = ~F.col("accepted")

    def assign_run_ids(series: Series) -> DataFrame:
        """Count preceding accepted polls, so that a run of failures and the poll that ends it share a run id."""
        return series.with_totals(
            run=running_sum(F.col("accepted").cast("int"), inclusive=False)
        ).to_frame()

    runs = apply_per_series(
        materialize(polls), ["poller_id"], ["fetched_at", "response_id"], assign_run_ids
    )
    run_stats = runs.groupBy("poller_id", "run").agg(
        F.min(F.struct("fetched_at", "response_id"))["response_id"].alias(
            "first_response_id"
        ),
        F.min("fetched_at").alias("started_at"),
        F.max(F.when(is_failed, F.col("fetched_at"))).alias("last_failed_at"),
        F.count_if(is_failed).alias("failed_polls"),
        F.count_if(F.col("status") == THROTTLED_STATUS).alias("throttled_polls"),
        F.max(F.when(~is_failed, F.col("fetched_at"))).alias("recovered_at"),
    )
    return run_stats.where(F.col("failed_polls") > 0).drop("run")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each topic partition, with the broker times before and after each gap."""

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_columns = {"offset_before": "msg_offset", "time_before": "broker_time"}
        return df.withColumns(
            {name: F.lag(column).over(window) for name, column in lag_columns.items()}
        )

    offsets = messages.select("partition_id", "msg_offset", "broker_time")
    block = F.shiftright("msg_offset", _OFFSETS_PER_BLOCK_BITS)
    partitions = Series.in_blocks(offsets, ["partition_id"], ["msg_offset"], block)
    gaps = partitions.with_neighbours(with_previous, before=1).select(
        "partition_id",
        (F.col("offset_before") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("offset_before") - 1).alias("missing_count"),
        "time_before",
        F.col("broker_time").alias("time_after"),
    )
    return gaps.where(F.col("missing_count") > 0)


def compute_watchlist_coverage(
    responses: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Classify each poller's listed or received coins as always, partly or never returned, or as unrequested."""
    # Also count every poll under a null id, so one aggregation yields both the totals and the per-coin counts.
    ids = F.array_union("coins.id", F.array(F.lit(None).cast("string")))
    returned = accepted_polls(responses, ["id"]).select(
        "poller_id", F.explode(ids).alias("id"), "fetched_at"
    )
    listed = explode_watchlists(watchlists).select("poller_id", "id")
    counts = (
        returned.unionByName(listed, allowMissingColumns=True)
        .groupBy("poller_id", "id")
        .agg(
            F.count("fetched_at").alias("returned_polls"),
            F.max("fetched_at").alias("last_returned_at"),
            F.bool_or(F.col("fetched_at").isNull()).alias("is_listed"),
        )
    )
    total_polls = F.max(
        F.when(F.col("id").isNull(), F.col("returned_polls")).otherwise(0)
    )
    status = (
        F.when(~F.col("is_listed"), "unrequested")
        .when(F.col("returned_polls") == 0, "never")
        .when(F.col("returned_polls") == F.col("accepted_polls"), "always")
        .otherwise("partly")
    )
    return (
        counts.withColumn(
            "accepted_polls", total_polls.over(Window.partitionBy("poller_id"))
        )
        .where(F.col("id").isNotNull())
        .select(
            "poller_id",
            "id",
            "accepted_polls",
            "returned_polls",
            "last_returned_at",
            status.alias("status"),
        )
    )


def profile_response_fields(responses: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON types of coins in accepted responses, with first and last seen times."""
    accepted = validate_responses(responses, ["id"]).where(is_accepted())
    coins = accepted.select(
        "fetched_at", F.explode(parse_untyped_objects(F.col("body"))).alias("coin")
    )
    entries = coins.select("fetched_at", F.inline(json_entries(F.col("coin"))))
    field_stats = entries.groupBy(
        "key", json_value_type(F.col("value")).alias("json_type")
    ).agg(
        F.count("*").alias("coin_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    field = decode_json_key(F.col("key"))
    return field_stats.select(
        field.alias("field"),
        *field_stats.columns[1:],
        field.isin(*COIN_FIELDS).alias("kept")
    )


def compute_clock_offsets(messages: DataFrame) -> DataFrame:
    """Aggregate messages by broker hour and clock offset (poller minus broker, rounded to 15 minutes)."""
    envelopes = readable_ticks(read_envelopes(messages, ["id"]))
    skew_seconds = F.unix_seconds("timestamp") - F.unix_seconds("broker_time")
    offset = (nearest_zone_offset(skew_seconds * micros(SECOND)) / micros(MINUTE)).cast(
        "long"
    )
    return envelopes.groupBy(
        floor_time("broker_time", HOUR).alias("broker_hour"),
        offset.alias("offset_minutes"),
    ).agg(
        F.count("*").alias("message_count"),
        F.sum(F.array_size("data")).alias("tick_count"),
        F.min(skew_seconds).alias("min_seconds"),
        F.max(skew_seconds).alias("max_seconds"),
        F.count_if(skew_seconds < -LOOKBACK.total_seconds()).alias("too_late_count"),
    )
