"""Queries that publish raw API responses to the topic and audit responses and messages."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feed import health, polling, responses, waste, wire
from tickloom.jobs import publishing
from tickloom.sources.dataset import read_table
from tickloom.sources.topic import FolderTopic
from tickloom.sources.workspace import generate_temp_path

PAGE_FIELDS = ("id", "current_price", "market_cap")


def publish_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each accepted response as one message and return the coin records read back from the topic."""
    topic = FolderTopic(generate_temp_path(spark, "topic"))
    publishing.publish_responses(read_table(spark, data_dir, "api_responses"), topic)
    return wire.explode_message_coins(topic.read(spark))


def publish_pending_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the polls missing from the topic and return each response's outcome."""
    raw_responses, archived_messages = (
        read_table(spark, data_dir, name)
        for name in ("api_responses", "topic_messages")
    )
    return publishing.publish_pending(
        raw_responses,
        FolderTopic(generate_temp_path(spark, "topic")),
        generate_temp_path(spark, "polls"),
        archived_messages,
    )


def republish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost topic from the tick table and return the coin records read back from the topic."""
    topic = FolderTopic(generate_temp_path(spark, "topic"))
    publishing.refill_topic(read_table(spark, data_dir, "ticks"), topic)
    return wire.explode_message_coins(topic.read(spark), PAGE_FIELDS)


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each response and return its validation verdict and coin count."""
    routed_df = publishing.route_responses(
        read_table(spark, data_dir, "api_responses"),
        generate_temp_path(spark, "responses"),
    )
    return routed_df.select("response_id", "poller_id", "verdict", "coin_count")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that ingestion silently drops and return every message's validation verdict and size."""
    routed_df = publishing.route_messages(
        read_table(spark, data_dir, "topic_messages"),
        generate_temp_path(spark, "messages"),
    )
    return routed_df.select(
        "partition_id", "msg_offset", "verdict", "record_count", "byte_count"
    )


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each poll's quotes to the coins on its poller's watchlist."""
    raw_responses = read_table(spark, data_dir, "api_responses")
    return responses.extract_watched_quotes(
        raw_responses, read_table(spark, data_dir, "watchlists")
    )


def market_cap_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 coins by market cap for each poll."""
    return responses.rank_coins_by_market_cap(
        read_table(spark, data_dir, "api_responses")
    )


def poller_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each poller's runs of consecutive failed polls and their recovery timestamps."""
    return health.find_outages(read_table(spark, data_dir, "api_responses"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges that the ingest stream silently skips."""
    return health.find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each poller's requested and returned coins to find unknown, intermittent and unrequested ids."""
    return health.compute_watchlist_coverage(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "watchlists"),
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the provider's fields and JSON types, including when they were seen and whether they are retained."""
    return health.profile_response_fields(read_table(spark, data_dir, "api_responses"))


def clock_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare poller and broker timestamps to detect messages stamped in local time or delivered late."""
    return health.compute_clock_offsets(read_table(spark, data_dir, "topic_messages"))


def poller_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poller's share of duplicate quotes and how often it is rate limited."""
    return waste.summarize_duplicate_quotes(
        read_table(spark, data_dir, "api_responses")
    )


def shared_poll_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest requests of up to 20 coins that cover all watchlists, fetching each coin only once."""
    return polling.plan_batched_requests(
        read_table(spark, data_dir, "watchlists"), read_table(spark, data_dir, "ticks")
    )


def topic_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages published more than once and count the resulting duplicate ticks."""
    return waste.find_duplicate_messages(read_table(spark, data_dir, "topic_messages"))


def stored_message_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which topic messages are already in the tick table, for resuming after a lost checkpoint."""
    return waste.count_ingested_ticks(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "ticks"),
    )
