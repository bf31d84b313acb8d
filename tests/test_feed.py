"""Test the pipeline from responses to messages to ticks, using inputs small enough to verify by hand."""

import json

from tests import samples
from tests.compare import assert_same_rows
from tests.samples import (
    COIN,
    MESSAGE_CASES,
    RESPONSE_CASES,
    WIDE_COIN,
    at,
    envelope,
    make_df,
    collect_sorted,
)
from tickloom import schemas
from tickloom.feed import health, wire
from tickloom.feed.responses import CoinSelection
from tickloom.jobs import publishing
from tickloom.sources.topic import FolderTopic, KafkaTopic, from_kafka_records


def make_responses_df(spark):
    rows = [
        (index, 1, at(index), status, body)
        for index, (status, body, *_) in enumerate(RESPONSE_CASES.values())
    ]
    return make_df(spark, schemas.RESPONSE_SCHEMA, rows)


def published(spark, topic_dir, responses, selection=CoinSelection()) -> list[dict]:
    topic = FolderTopic(str(topic_dir))
    publishing.publish_responses(responses, topic, selection)
    return sorted(
        (json.loads(row.value) for row in topic.read(spark).collect()),
        key=lambda msg: msg["timestamp"],
    )


def test_classifies_responses_and_quarantines_rejected(spark, tmp_path):
    routed_df = publishing.route_responses(make_responses_df(spark), str(tmp_path))
    verdicts = [
        row[1:]
        for row in collect_sorted(routed_df, "response_id", "verdict", "coin_count")
    ]
    assert dict(zip(RESPONSE_CASES, verdicts)) == {
        name: case[2:] for name, case in RESPONSE_CASES.items()
    }

    quarantine_df = spark.read.parquet(f"{tmp_path}/outcome=quarantined")
    rejected = {
        (body, verdict)
        for _, body, verdict, _ in RESPONSE_CASES.values()
        if verdict != "accepted"
    }
    assert set(collect_sorted(quarantine_df, "body", "verdict")) == rejected


def test_classifies_messages_and_quarantines_dropped_payloads(spark, tmp_path):
    messages = samples.messages(spark, [value for value, *_ in MESSAGE_CASES.values()])
    routed_df = publishing.route_messages(messages, str(tmp_path))
    verdicts = [
        row[1:]
        for row in collect_sorted(routed_df, "msg_offset", "verdict", "record_count")
    ]
    assert dict(zip(MESSAGE_CASES, verdicts)) == {
        name: case[1:] for name, case in MESSAGE_CASES.items()
    }
    assert wire.extract_ticks(messages).count() == sum(count for _, count in verdicts)

    dropped = {
        (value,)
        for value, verdict, _ in MESSAGE_CASES.values()
        if verdict in wire.DROPPED_VERDICTS
    }
    assert (
        set(
            collect_sorted(
                spark.read.parquet(f"{tmp_path}/outcome=quarantined"), "value"
            )
        )
        == dropped
    )


def test_rejected_responses_are_counted_and_do_not_block_publishing(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    counts = publishing.publish_responses(make_responses_df(spark), topic)
    verdicts = [verdict for _, _, verdict, _ in RESPONSE_CASES.values()]
    assert counts == {verdict: verdicts.count(verdict) for verdict in verdicts}
    assert topic.read(spark).count() == counts["accepted"]


def test_published_coins_have_exactly_eight_fields_with_explicit_nulls(spark, tmp_path):
    responses = samples.responses(spark, [[WIDE_COIN, {"id": "bêta"}], []], step=59.9)
    assert published(spark, tmp_path, responses) == [
        {
            "timestamp": "2025-03-05 00:00:00",
            "data": [COIN, dict.fromkeys(COIN) | {"id": "bêta"}],
        },
        {"timestamp": "2025-03-05 00:00:59", "data": []},
    ]


def test_selection_paginates_listed_coins_by_market_cap(spark, tmp_path):
    market_caps = {
        "tiny": 1,
        "unknown": None,
        "unlisted": 900,
        "b": 50,
        "a": 50,
        "huge": 800,
    }
    responses = samples.responses(
        spark, [[{"id": coin, "market_cap": cap} for coin, cap in market_caps.items()]]
    )
    coin_ids = [coin for coin in market_caps if coin != "unlisted"]
    pages = [
        published(
            spark,
            tmp_path / str(page),
            responses,
            CoinSelection(coin_ids, page_size=3, page=page),
        )[0]["data"]
        for page in (1, 2, 3)
    ]
    assert [[coin["id"] for coin in page] for page in pages] == [
        ["huge", "a", "b"],
        ["tiny", "unknown"],
        [],
    ]


def test_poller_without_watchlist_publishes_empty_envelopes(spark, tmp_path):
    body = [{"id": "alpha"}, {"id": "Beta"}, {"id": "gamma "}, {}]
    responses = samples.responses(spark, [body], poller=1).union(
        samples.responses(spark, [body], poller=2)
    )
    watchlists = make_df(
        spark, schemas.WATCHLIST_SCHEMA, [(1, " alpha ,beta,,gamma ,alpha,")]
    )
    messages = published(
        spark, tmp_path, responses, CoinSelection(watchlists=watchlists)
    )
    assert sorted([coin["id"] for coin in message["data"]] for message in messages) == [
        [],
        ["alpha"],
    ]


def test_mistyped_field_becomes_null_and_other_fields_are_preserved(spark):
    coins = [COIN | {"market_cap": 12.0}, COIN | {"current_price": "12.5"}, None]
    ticks = wire.extract_ticks(samples.messages(spark, [envelope(coins, "n/a")]))
    assert ticks.columns == list(schemas.TICK_COLUMNS)
    assert collect_sorted(
        ticks, "timestamp", "id", "price", "market_cap", "low_24h"
    ) == [
        ("n/a", None, None, None, None),
        ("n/a", "alpha", None, 9_000_000_000, 12.0),
        ("n/a", "alpha", 12.5, None, 12.0),
    ]


def test_ticks_round_trip_through_refilled_topic(spark, tmp_path, small_series_are_hot):
    same_timestamp = [
        ("n/a", f"coin-{index % 50}", '"\\é', 1e-9 * index, index % 7 or None)
        for index in range(300)
    ]
    duplicates = [(None, "alpha", None, 0.1)] * 150
    ticks = samples.ticks(
        spark, same_timestamp, duplicates, samples.series(None, [None, 0.0])
    )
    topic = FolderTopic(str(tmp_path))
    publishing.refill_topic(ticks, topic)
    assert_same_rows(wire.extract_ticks(topic.read(spark)), ticks, tolerance=0)
    record_counts = [
        count
        for (count,) in collect_sorted(
            wire.audit_messages(topic.read(spark)), "record_count"
        )
    ]
    assert record_counts == [1, 1, 10, *[20] * 22]


def test_field_profile_treats_quoted_numbers_as_strings_and_deduplicates_keys(spark):
    body = '[{"id": 1, "id": "1", "a\\"b": {"id": null}, "": [], "on": false, "off": null, "n": -1e3}]'
    profile_df = health.profile_response_fields(
        make_df(spark, schemas.RESPONSE_SCHEMA, [(1, 1, at(0), 200, body)])
    )
    assert collect_sorted(profile_df, "field", "json_type", "coin_count", "kept") == [
        ("", "array", 1, False),
        ('a"b', "object", 1, False),
        ("id", "string", 1, True),
        ("n", "number", 1, False),
        ("off", "null", 1, False),
        ("on", "boolean", 1, False),
    ]


def test_outage_lasts_until_next_accepted_poll_regardless_of_gap(spark):
    polls = [(0, 429), (30, None), (200_000, 429), (400_000, 200), (400_030, 500)]
    rows = [
        (index, 1, at(second), status, "[]")
        for index, (second, status) in enumerate(polls)
    ]
    assert collect_sorted(
        health.find_outages(make_df(spark, schemas.RESPONSE_SCHEMA, rows))
    ) == [
        (1, 0, at(0), at(200_000), 3, 2, at(400_000)),
        (1, 4, at(400_030), at(400_030), 1, 0, None),
    ]


def test_kafka_connector_options_and_record_conversion(spark):
    topic = KafkaTopic("broker:9092", "prices", {"minPartitions": "64"})
    assert topic.read_options == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "prices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert (
        topic.write_options.items() >= {"topic": "prices", "kafka.acks": "all"}.items()
    )
    assert (
        topic.write_options["kafka.delivery.timeout.ms"]
        == topic.write_options["kafka.max.block.ms"]
        == "10000"
    )
    assert (
        KafkaTopic("broker:9092", "prices", ack_seconds=3).write_options[
            "kafka.request.timeout.ms"
        ]
        == "1500"
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = from_kafka_records(
        make_df(spark, kafka_schema, [(None, b"{}", "prices", 3, 17, at(0))])
    )
    assert_same_rows(
        messages, make_df(spark, schemas.MESSAGE_SCHEMA, [(3, 17, at(0), b"{}")])
    )
