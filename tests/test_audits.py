"""Tests for the feed and schedule audits, using synthetic inputs small enough to verify by hand."""

import json

from tests import samples
from tests.samples import at, envelope, make_df, collect_sorted, series, stamp, ticks
from tickloom import schemas
from tickloom.feed import health, polling, waste
from tickloom.market import cycles, overview
from tickloom.market.metrics import audit_change_spans
from tickloom.market.repairs import find_id_variants


def runs(spark, *start_offsets: float):
    return make_df(
        spark,
        schemas.CYCLE_RUN_SCHEMA,
        [(cycle_id, at(seconds)) for cycle_id, seconds in enumerate(start_offsets, 1)],
    )


def test_lookback_spans_420_seconds_with_inclusive_bounds(spark):
    ticks_df = ticks(
        spark,
        series("alpha", [1.0] * 11, step=42),
        series(None, [0.0, None], step=0),
        series("out", [1, 1], -1, 422),
    )
    actual = collect_sorted(
        cycles.compute_lookback_counts(ticks_df, runs(spark, 420, 420, 9_000))
    )
    assert actual == [
        (1, at(420), 13, 2, 1, False),
        (2, at(420), 13, 2, 1, False),
        (3, at(9_000), 0, 0, 0, True),
    ]


def test_coverage_counts_shared_lookback_boundary_as_overlap(spark):
    ticks_df = ticks(
        spark, [(stamp(second), "alpha") for second in (0, 419, 420, 421, 840, 841)]
    )
    assert collect_sorted(
        cycles.compute_schedule_coverage(ticks_df, runs(spark, 420, 840))
    ) == [(at(0), 1, 4, 1, 1)]


def test_longer_lookback_trades_missed_ticks_for_duplicate_rows(spark):
    ticks_df = ticks(spark, series("alpha", [1.0] * 27))
    lookbacks_df = cycles.evaluate_lookbacks(
        ticks_df, runs(spark, 420, 780), minutes=[4, 5, 7]
    )
    actual = collect_sorted(
        lookbacks_df,
        "lookback_minutes",
        "missed_ticks",
        "surplus_rows",
        "warm_coin_count",
    )
    assert actual == [(4, 9, 0, 0), (5, 5, 0, 2), (7, 0, 3, 2)]


def test_warm_up_losses_count_only_changes_computable_from_full_history(spark):
    # The lookback covers the last 3 of 11 "slow" ticks, 15 of 29 "busy" ticks, and all 5 ticks with a null ID.
    ticks_df = ticks(
        spark,
        series("slow", [1.0] * 11, -1_680, 210),
        series("busy", [1.0] * 29, -420),
        series(None, [0.0] * 5),
    )
    actual = collect_sorted(
        cycles.compute_warm_up_losses(ticks_df, runs(spark, 420, 9_000))
    )
    assert actual == [(1, at(420), 23, 11, 3, 1), (2, at(9_000), 0, 0, 0, 0)]


def test_change_spans_at_tolerance_bounds_are_not_flagged(spark):
    steps = {None: 0, "fast": 23, "lowest": 24, "highest": 36, "slow": 37}
    ticks_df = ticks(
        spark,
        *(series(coin, [None] * 11, step=step) for coin, step in steps.items()),
        series("short", [1.0] * 10),
    )
    assert collect_sorted(
        audit_change_spans(ticks_df),
        "id",
        "mean_seconds",
        "too_short_count",
        "too_long_count",
    ) == [
        (None, 0, 1, 0),
        ("fast", 230, 1, 0),
        ("highest", 360, 0, 0),
        ("lowest", 240, 0, 0),
        ("slow", 370, 0, 1),
    ]


def test_cross_rates_require_positive_close_for_both_coins(spark):
    ticks_df = ticks(
        spark,
        series("base", [2.0, 0.0, 4.0], step=60),
        series("other", [1.0, 3.0, 5.0]),
        series(None, [1.0] * 9),
    )
    assert collect_sorted(overview.compute_cross_rates(ticks_df)) == [
        ("other", at(0), 3.0, "base", 1.5)
    ]


def test_duplicate_quotes_require_same_coin_and_provider_timestamp(spark):
    quote = {"id": "alpha", "last_updated": "first"}
    bodies = [
        [quote, quote, {"id": "undated"}],
        [quote, quote | {"last_updated": "second"}],
        [],
    ]
    throttled_df = make_df(
        spark,
        schemas.RESPONSE_SCHEMA,
        [(8, 1, at(0), 429, json.dumps([quote])), (9, 2, at(0), 429, None)],
    )
    actual = collect_sorted(
        waste.summarize_duplicate_quotes(
            samples.responses(spark, bodies).union(throttled_df)
        )
    )
    assert actual == [(1, 4, 1, 4, 2, 0.5), (2, 1, 1, 0, 0, None)]


def test_duplicate_messages_require_identical_payloads_containing_ticks(spark):
    payload = envelope([{"id": "alpha"}, None])
    rows = [
        (1, 5, at(0), payload),
        (0, 7, at(0), payload),
        (0, 1, at(9), payload),
        (0, 2, at(0), payload + b" "),
    ]
    rows += [
        (2, offset, at(0), value)
        for offset, value in enumerate([None, b"junk", envelope([])] * 2)
    ]
    assert collect_sorted(
        waste.find_duplicate_messages(make_df(spark, schemas.MESSAGE_SCHEMA, rows))
    ) == [(0, 7, at(0), at(9), 3, 4)]


def test_message_is_stored_when_all_ticks_have_null_safe_match(spark):
    stored_quote = {"id": "alpha", "current_price": 0}
    new_quote = {"id": "alpha", "current_price": 1}
    values = [
        envelope([stored_quote, None], stamp(0)),
        envelope([stored_quote, new_quote], stamp(0)),
        envelope([stored_quote], None),
        envelope([]),
    ]
    ticks_df = ticks(spark, [(stamp(0), "alpha", None, 0.0)] * 2, [(stamp(0),)])
    actual = collect_sorted(
        waste.count_ingested_ticks(samples.messages(spark, values), ticks_df)
    )
    assert actual == [
        (0, 0, 2, 2, "stored"),
        (0, 1, 2, 1, "partly"),
        (0, 2, 1, 0, "new"),
    ]


def test_batched_requests_order_coins_without_ticks_last(spark):
    watchlists_df = make_df(
        spark,
        schemas.WATCHLIST_SCHEMA,
        [(1, "small, big,a-new-listing"), (2, "big,capless,big")],
    )
    ticks_df = ticks(
        spark,
        series("big", [1.0], market_cap=9),
        series("small", [1.0], market_cap=1),
        series("capless", [1.0]),
    )
    assert collect_sorted(
        polling.plan_batched_requests(watchlists_df, ticks_df, page_size=3)
    ) == [
        (1, 1, "big", 9, 2, True),
        (1, 2, "small", 1, 1, True),
        (1, 3, "capless", None, 1, True),
        (2, 1, "a-new-listing", None, 1, False),
    ]


def test_id_variants_prefer_normalized_spelling_on_tie(spark):
    ticks_df = ticks(
        spark, *(series(spelling, [1.0]) for spelling in ("alpha", "ALPHA", " alpha"))
    )
    assert collect_sorted(find_id_variants(ticks_df), "id", "main_id") == [
        (" alpha", "alpha"),
        ("ALPHA", "alpha"),
    ]


def test_outage_spans_first_failure_to_next_accepted_poll(spark):
    responses = [(429, "[]"), (200, "cut"), (200, "[]"), (200, "[]"), (None, None)]
    responses_df = make_df(
        spark,
        schemas.RESPONSE_SCHEMA,
        [(9 - poll, 1, at(poll), *response) for poll, response in enumerate(responses)],
    )
    assert collect_sorted(health.find_outages(responses_df)) == [
        (1, 5, at(4), at(4), 1, 0, None),
        (1, 9, at(0), at(1), 2, 1, at(2)),
    ]


def test_offset_gaps_are_detected_only_between_messages_in_same_partition(spark):
    rows = [(0, 5, at(0)), (0, 6, at(1)), (0, 70_000, at(2)), (1, 8, at(3))]
    assert collect_sorted(
        health.find_offset_gaps(make_df(spark, schemas.MESSAGE_SCHEMA, rows))
    ) == [(0, 7, 69_999, 69_993, at(1), at(2))]


def test_clock_offsets_round_half_up_to_nearest_15_minutes(spark):
    messages_df = samples.messages(
        spark,
        [
            envelope([None], stamp(skew_seconds))
            for skew_seconds in (-451, -450, -420, 449, 450)
        ],
    )
    actual = collect_sorted(
        health.compute_clock_offsets(messages_df),
        "offset_minutes",
        "message_count",
        "too_late_count",
    )
    assert actual == [(-15, 1, 1), (0, 3, 1), (15, 1, 0)]
