"""Publish landed responses to the topic, and audit records that are rejected before reaching the tick table."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.feed.responses import (
    RESPONSE_VERDICTS,
    CoinSelection,
    is_accepted,
    validate_responses,
    to_envelopes,
)
from tickloom.feed.wire import (
    DROPPED_VERDICTS,
    audit_messages,
    encode_envelopes,
    poll_signature,
    read_envelopes,
    ticks_to_envelopes,
)
from tickloom.functions.time import format_time
from tickloom.sources.outputs import replace_table
from tickloom.sources.topic import Topic
from tickloom.sources.workspace import materialize

log = logging.getLogger(__name__)


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count validated responses by verdict."""
    return [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in RESPONSE_VERDICTS
    ]


def build_poll_messages(validated: DataFrame, selection: CoinSelection) -> DataFrame:
    """Build one message per accepted response, even if ``selection`` filters out all of its coins."""
    polls = validated.where(is_accepted()).select("poller_id", "fetched_at", "coins")
    return encode_envelopes(to_envelopes(selection.apply(polls)))


def publish_responses(
    responses: DataFrame, topic: Topic, selection: CoinSelection = CoinSelection()
) -> dict[str, int]:
    """Publish all accepted responses and return the response count per verdict, in a single pass."""
    observation = Observation()
    topic.publish(
        build_poll_messages(
            validate_responses(responses).observe(observation, *verdict_counts()),
            selection,
        )
    )
    counts = observation.get
    rejected = {
        verdict: count
        for verdict, count in counts.items()
        if count and verdict != "accepted"
    }
    log.info("Published %d polls; rejected %s", counts["accepted"], rejected or "none")
    return counts


def publish_pending(
    responses: DataFrame,
    topic: Topic,
    output_dir: str,
    archive: DataFrame | None = None,
    selection: CoinSelection = CoinSelection(),
) -> DataFrame:
    """Publish accepted polls not already in the topic or its ``archive``, and overwrite ``output_dir/outcomes``.

    That table records each response's ``outcome``: ``rejected``, ``repeat`` (duplicate of an earlier response),
    ``on_topic``, ``published`` or ``unacknowledged``. Spark does not report which messages of a failed write were
    delivered, so all of them are marked unacknowledged. The next run skips those on the topic and retries the rest.
    """
    spark = responses.sparkSession
    validated = materialize(selection.apply(validate_responses(responses).drop("body")))
    sent = (
        topic.read(spark) if archive is None else topic.read(spark).unionByName(archive)
    )
    sent_signatures = (
        read_envelopes(sent, ["id"])
        .select(poll_signature(F.col("timestamp"), F.col("data.id")))
        .distinct()
    )
    first_responses = (
        validated.where(is_accepted())
        .groupBy("poller_id", "fetched_at")
        .agg(F.min("response_id").alias("response_id"))
    )

    signature = poll_signature(format_time("fetched_at"), F.col("coins.id"))
    skip_reason = (
        F.when(~is_accepted(), "rejected")
        .when(F.isnull("is_first"), "repeat")
        .when(F.col("is_heard"), "on_topic")
    )
    publish_plan = materialize(
        validated.select(
            "response_id",
            "poller_id",
            "verdict",
            signature,
            F.array_size("coins").alias("record_count"),
        )
        .join(
            first_responses.select("response_id", F.lit(True).alias("is_first")),
            "response_id",
            "left",
        )
        .join(sent_signatures.withColumn("is_heard", F.lit(True)), "signature", "left")
        .select(
            "response_id", "poller_id", skip_reason.alias("outcome"), "record_count"
        )
    )
    pending = validated.join(
        publish_plan.where(F.isnull("outcome")), "response_id", "left_semi"
    )
    try:
        topic.publish(encode_envelopes(to_envelopes(pending)))
        outcomes = publish_plan.fillna({"outcome": "published"})
    except (Py4JJavaError, PySparkException):
        log.exception("The topic did not acknowledge all pending polls")
        outcomes = publish_plan.fillna({"outcome": "unacknowledged"})
    published_count = F.when(F.col("outcome") == "published", F.col("record_count"))
    return replace_table(
        outcomes.withColumn("record_count", published_count), output_dir, "outcomes"
    )


def refill_topic(ticks: DataFrame, topic: Topic) -> None:
    """Republish the entire tick table, so that ingesting the topic reproduces its rows exactly.

    JSON cannot represent NaN or infinity, so those values are ingested as null.
    """
    topic.publish(encode_envelopes(ticks_to_envelopes(ticks)))


def route_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Append responses, with body and verdict, to the tables ``outcome=accepted`` and ``outcome=quarantined``.

    Both lie in ``folder`` and are returned together.
    """
    validated = (
        validate_responses(responses, ["id"])
        .withColumn("coin_count", F.array_size("coins"))
        .drop("coins")
    )
    return _write_partitioned_by_outcome(validated, ~is_accepted(), output_dir)


def route_messages(messages: DataFrame, output_dir: str) -> DataFrame:
    """Route messages like ``route_responses``. Only those ingestion drops are quarantined and keep their payload."""
    is_dropped = F.col("verdict").isin(*DROPPED_VERDICTS)
    audited = audit_messages(messages).withColumn(
        "value", F.when(is_dropped, F.col("value"))
    )
    return _write_partitioned_by_outcome(audited, is_dropped, output_dir)


def _write_partitioned_by_outcome(
    df: DataFrame, is_quarantined: Column, output_dir: str
) -> DataFrame:
    """Write both outcome partitions in a single pass to avoid parsing the input twice."""
    routed = df.withColumn(
        "outcome", F.when(is_quarantined, "quarantined").otherwise("accepted")
    )
    routed.write.partitionBy("outcome").mode("append").parquet(output_dir)
    return df.sparkSession.read.schema(routed.schema).parquet(output_dir)
