"""Tests for repairs inferred from ticks alone, using broker timestamps as ground truth."""

import os

from pyspark.sql import functions as F

from tests.samples import at, collect_sorted, series, stamp, ticks
from tickloom.feed.wire import extract_ticks
from tickloom.functions.time import nearest_zone_offset
from tickloom.market.repairs import find_id_variants, repair_local_timestamps
from tickloom.market.ticks import filter_identified_ticks
from tickloom.sources.dataset import read_table


def test_repaired_timestamps_match_broker_time(spark):
    messages = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "topic_messages"
    )
    ticks_df = filter_identified_ticks(extract_ticks(messages, keep=["broker_time"]))
    offset_minutes = (
        nearest_zone_offset(F.unix_micros("timestamp") - F.unix_micros("broker_time"))
        / 60e6
    )
    broker_offsets = set(
        collect_sorted(
            ticks_df.select(
                "id", "timestamp", offset_minutes.cast("int").alias("minutes")
            ).where("minutes != 0")
        )
    )
    repaired = set(
        collect_sorted(
            repair_local_timestamps(ticks_df.drop("broker_time")),
            "id",
            "timestamp",
            "offset_minutes",
        )
    )

    # A timestamp far behind broker time may just be a late message, but one ahead of it must be in another time zone.
    positive_offsets = {tick for tick in broker_offsets if tick[2] > 0}
    assert len(repaired & broker_offsets) >= 0.95 * len(repaired)
    assert len(repaired & positive_offsets) >= 0.8 * len(positive_offsets) > 0


def test_stale_quote_is_not_treated_as_local_time(spark):
    stale_ticks = series("frozen", [1.0] * 200, last_updated=stamp(0))
    local_ticks = series("local", [2.0], start=3_610, last_updated=stamp(0))
    assert collect_sorted(
        repair_local_timestamps(ticks(spark, stale_ticks, local_ticks))
    ) == [("local", at(3_610), 2.0, 60, at(10))]


def test_id_variants_map_to_most_frequent_spelling(spark):
    ticks_df = ticks(
        spark,
        series("alpha", [1.0] * 2),
        series("ALPHA", [1.0]),
        series("alpha ", [1.0]),
        [(None, "Beta")],
    )
    assert collect_sorted(find_id_variants(ticks_df)) == [
        ("ALPHA", "alpha", 1, 0.25),
        ("alpha ", "alpha", 1, 0.25),
    ]
