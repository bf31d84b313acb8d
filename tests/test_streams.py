"""A stream must end with the same table however its input is cut, ordered, interrupted and replayed."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.ahead import prefetch_results
from tests.compare import assert_same_rows, open_dataset
from tests.samples import at, envelope, make_df, collect_sorted, stamp
from tickloom import schemas
from tickloom.feed.responses import CoinSelection
from tickloom.feed.wire import explode_message_coins
from tickloom.plans import streams_sql
from tickloom.plans.feed import PAGE_FIELDS
from tickloom.sources import versioned
from tickloom.sources.dataset import read_table, stream_table, get_table_path
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import FolderTopic
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.ingest import DistinctTicks, start_ingest
from tickloom.streaming.monitoring import DeliveryCheck, PollerSessions
from tickloom.streaming.prices import (
    LatestPrices,
    LiveMetrics,
    MinuteCandles,
    PriceAlerts,
    WindowMovers,
)
from tickloom.streaming.publish import start_publishing
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER
from tickloom.streaming.traffic import SilentCoins, TopicTraffic

MESSAGES = "topic_messages"
RESPONSES = "api_responses"
NUM_SPLITS = 3

TABLE_STREAMS = {
    DistinctTicks: ([MESSAGES], streams_sql.STREAM_DEDUP_TICKS),
    LatestPrices: ([MESSAGES], streams_sql.STREAM_LATEST_PRICES),
    MinuteCandles: ([MESSAGES], streams_sql.STREAM_CANDLES),
    WindowMovers: ([MESSAGES], streams_sql.STREAM_WINDOW_MOVERS),
    LiveMetrics: ([MESSAGES], streams_sql.STREAM_METRICS),
    PriceAlerts: ([MESSAGES], streams_sql.STREAM_PRICE_ALERTS),
    TopicTraffic: ([MESSAGES], streams_sql.STREAM_TOPIC_TRAFFIC),
    SilentCoins: ([MESSAGES], streams_sql.STREAM_SILENT_COINS),
    PollerSessions: ([RESPONSES], streams_sql.STREAM_POLLER_SESSIONS),
    DeliveryCheck: ([RESPONSES, MESSAGES], streams_sql.STREAM_DELIVERY_CHECK),
}


def write_landing_split(dataset: str, landing: Path, name: str, part: int) -> None:
    """Land one of ``PARTS`` random shares of a table, so that most rows come out of order."""
    table = pq.read_table(get_table_path(dataset, name))
    places = random.Random(name).sample(range(table.num_rows), table.num_rows)
    folder = Path(get_table_path(str(landing), name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.take(places[part::NUM_SPLITS]), folder / f"part-{part}.parquet"
    )


def delete_checkpoint_commit(checkpoint: Path, batch: int) -> None:
    """Leave the checkpoint as a crash does that comes after a batch was written and before it was recorded."""
    for name in (str(batch), f".{batch}.crc"):
        (checkpoint / "commits" / name).unlink()


def expected_rows(dataset: str, statement: str):
    return open_dataset(dataset).sql(statement).to_arrow_table()


def make_quote_message(second: float, price: float, coin: str = "alpha") -> bytes:
    return envelope([{"id": coin, "current_price": price}], stamp(second))


@pytest.fixture(scope="module")
def after_rough_runs(request, spark, damaged_dataset, tmp_path_factory):
    """The table of each stream after its input came in random parts, with a stop after each and one batch replayed."""

    def run(stream):
        folder, (tables, _) = (
            tmp_path_factory.mktemp(stream.__name__),
            TABLE_STREAMS[stream],
        )
        for part in range(NUM_SPLITS):
            if part == NUM_SPLITS - 1:
                delete_checkpoint_commit(folder / "stream" / "checkpoint", part - 1)
            for name in tables:
                write_landing_split(damaged_dataset, folder, name, part)
            sources = [stream_table(spark, str(folder), name) for name in tables]
            result = stream(spark, f"{folder}/stream").catch_up(*sources)
        return result.toArrow()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versioned, "MERGE_EVERY", 2)
        yield prefetch_results(request, "stream", run)


@pytest.mark.parametrize("stream", TABLE_STREAMS, ids=lambda stream: stream.__name__)
def test_table_survives_disorder_restarts_and_a_replay(
    after_rough_runs, damaged_dataset, stream
):
    _, statement = TABLE_STREAMS[stream]
    assert_same_rows(
        after_rough_runs[stream].result(), expected_rows(damaged_dataset, statement)
    )


@pytest.mark.parametrize(
    "stream", [TopicTraffic, SilentCoins], ids=lambda stream: stream.__name__
)
def test_no_message_is_lost_when_one_partition_is_read_after_the_others(
    spark, dataset, tmp_path, stream
):
    table = pq.read_table(get_table_path(dataset, MESSAGES)).sort_by(
        [("partition_id", "ascending"), ("broker_time", "ascending")]
    )
    topic = FolderTopic(str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    file_rows = table.num_rows // 4 + 1
    Path(topic.path).mkdir()
    for part in range(4):
        pq.write_table(
            table.slice(part * file_rows, file_rows),
            f"{topic.path}/part-{part}.parquet",
        )
    found = stream(spark, f"{tmp_path}/stream").catch_up(topic.subscribe(spark))
    assert_same_rows(found, expected_rows(dataset, TABLE_STREAMS[stream][1]))


@pytest.mark.parametrize(
    "stream",
    [LiveMetrics, PriceAlerts, PollerSessions],
    ids=lambda stream: stream.__name__,
)
def test_a_batch_opens_no_date_before_its_own(spark, tmp_path, monkeypatch, stream):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 16)
    (name,), _ = TABLE_STREAMS[stream]

    def land(*seconds: int) -> None:
        sent = make_df(
            spark,
            schemas.MESSAGE_SCHEMA,
            [
                (0, second, at(second), make_quote_message(second, second + 1.0))
                for second in seconds
            ],
        )
        landed = make_df(
            spark,
            schemas.RESPONSE_SCHEMA,
            [(second, 1, at(second), 200) for second in seconds],
        )
        (sent if name == MESSAGES else landed).coalesce(1).write.mode("append").parquet(
            get_table_path(str(tmp_path), name)
        )

    def catch_up(folder: str):
        return stream(spark, f"{tmp_path}/{folder}").catch_up(
            stream_table(spark, str(tmp_path), name)
        )

    land(0, 30, 60)
    catch_up("stream")
    old_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("stream/*/commit=*/day=2025-03-05/*.parquet")
    }
    for file in old_files:
        file.write_bytes(b"corrupted for the test")
    land(200_000, 200_030)
    catch_up("stream")
    for file, content in old_files.items():
        file.write_bytes(content)
    assert old_files
    assert_same_rows(stream(spark, f"{tmp_path}/stream").read(), catch_up("at_once"))


def test_ingest_stores_every_message_once_across_restarts(
    spark, damaged_dataset, tmp_path
):
    table = TickTable(f"{tmp_path}/ticks")

    def ingest() -> None:
        messages = stream_table(spark, str(tmp_path), MESSAGES)
        start_ingest(
            messages, table, f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    for part in range(NUM_SPLITS):
        write_landing_split(damaged_dataset, tmp_path, MESSAGES, part)
        ingest()
    delete_checkpoint_commit(tmp_path / "checkpoint", NUM_SPLITS - 1)
    ingest()
    ingest()

    # A batch that never finished leaves files that the commit log does not name.
    written = next(Path(table.path).glob("*/*.parquet"))
    written.with_name("part-unfinished.parquet").write_bytes(written.read_bytes())
    assert_same_rows(
        table.read(spark), expected_rows(damaged_dataset, streams_sql.INGEST_TICKS)
    )


def test_ingest_refuses_a_table_whose_checkpoint_is_lost(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    table = TickTable(f"{tmp_path}/ticks")
    topic.archive(samples.messages(spark, [make_quote_message(0, 1.0)]))
    start_ingest(
        topic.subscribe(spark), table, f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    with pytest.raises(ValueError, match="restore its checkpoint"):
        start_ingest(
            topic.subscribe(spark), table, f"{tmp_path}/another", AVAILABLE_NOW_TRIGGER
        )


def test_publishing_resumes_from_its_checkpoint(spark, damaged_dataset, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    selection = CoinSelection(
        watchlists=read_table(spark, damaged_dataset, "watchlists"), page_size=20
    )
    for part in range(NUM_SPLITS):
        write_landing_split(damaged_dataset, tmp_path, RESPONSES, part)
        responses = stream_table(spark, str(tmp_path), RESPONSES)
        query = start_publishing(
            responses, topic, f"{tmp_path}/checkpoint", AVAILABLE_NOW_TRIGGER, selection
        )
        query.awaitTermination()
    assert query.lastProgress.observedMetrics["verdicts"].http_error > 0
    expected = expected_rows(damaged_dataset, streams_sql.STREAM_PUBLISH_WATCHLISTS)
    assert_same_rows(explode_message_coins(topic.read(spark), PAGE_FIELDS), expected)


def test_a_crash_between_two_tables_of_a_batch_loses_and_doubles_nothing(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(f"{tmp_path}/topic")
    stream = MinuteCandles(spark, f"{tmp_path}/stream")
    topic.archive(
        samples.messages(
            spark,
            [
                make_quote_message(0, 2.0),
                make_quote_message(30, 3.0),
                make_quote_message(-420, 9.0),
                make_quote_message(-421, 9.0),
            ],
        )
    )

    def crash(*_) -> None:
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(VersionedTable, "accumulate", crash)
        stream.catch_up(topic.subscribe(spark))
    candles = stream.catch_up(topic.subscribe(spark))
    assert collect_sorted(candles, "minute_start", "open", "close", "tick_count") == [
        (at(-420), 9, 9, 1),
        (at(0), 2, 3, 2),
    ]
    assert collect_sorted(stream.late_messages.read(), "msg_offset", "value") == [
        (3, make_quote_message(-421, 9.0))
    ]


def test_a_late_tick_withdraws_one_alert_and_frees_another(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    stream = PriceAlerts(spark, f"{tmp_path}/stream")
    prices = {0: 100.0, 30: 100.0, 300: 110.0, 600: 110.0}
    topic.archive(
        samples.messages(
            spark, [make_quote_message(*point) for point in prices.items()]
        )
    )
    assert collect_sorted(stream.catch_up(topic.subscribe(spark)), "timestamp") == [
        (at(300),)
    ]
    topic.archive(samples.messages(spark, [make_quote_message(60, 105.0)]))
    assert collect_sorted(stream.catch_up(topic.subscribe(spark)), "timestamp") == [
        (at(60),),
        (at(600),),
    ]


def test_a_late_tick_can_show_that_a_move_was_none(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    stream = PriceAlerts(spark, f"{tmp_path}/stream")

    def alerts_after(*values: bytes) -> list[tuple]:
        topic.archive(samples.messages(spark, values))
        return collect_sorted(stream.catch_up(topic.subscribe(spark)), "timestamp")

    assert alerts_after(
        make_quote_message(0, 100.0),
        make_quote_message(60, 100.8),
        make_quote_message(90, 101.2),
    ) == [(at(90),)]
    assert alerts_after(envelope([])) == [(at(90),)]
    assert alerts_after(make_quote_message(30, 100.5)) == []


def test_a_coin_is_silent_after_seven_whole_minutes(spark, tmp_path):
    heard = {
        "pausing": [0, 7, 14],
        "silent": [0, 8],
        "not yet": [9],
        "steady": range(19),
    }
    rows = [
        (0, 0, at(60 * minute + 59), make_quote_message(0, 1.0, coin))
        for coin, minutes in heard.items()
        for minute in minutes
    ]
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.archive(make_df(spark, schemas.MESSAGE_SCHEMA, rows))
    silences = SilentCoins(spark, f"{tmp_path}/stream").catch_up(topic.subscribe(spark))
    assert collect_sorted(silences) == [
        ("silent", at(0), at(0), 1),
        ("silent", at(480), at(480), 1),
    ]


def test_a_late_response_joins_two_sessions(spark, tmp_path):
    def land(*seconds: float) -> list[tuple]:
        landed = make_df(
            spark,
            schemas.RESPONSE_SCHEMA,
            [(int(second), 1, at(second), 429) for second in seconds],
        )
        landed.write.mode("append").parquet(get_table_path(str(tmp_path), RESPONSES))
        sessions = PollerSessions(spark, f"{tmp_path}/stream").catch_up(
            stream_table(spark, str(tmp_path), RESPONSES)
        )
        return collect_sorted(
            sessions, "session_start", "session_end", "throttled_count"
        )

    assert land(0, 840) == [(at(0), at(0), 1), (at(840), at(840), 1)]
    assert land(420, 1260.5) == [(at(0), at(840), 3), (at(1260.5), at(1260.5), 1)]


def test_a_late_message_withdraws_a_notice_of_silence(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    stream = SilentCoins(spark, f"{tmp_path}/stream")

    def notices_after(*minutes: int) -> list[tuple]:
        topic.archive(
            make_df(
                spark,
                schemas.MESSAGE_SCHEMA,
                [
                    (0, 0, at(60 * minute), make_quote_message(0, 1.0))
                    for minute in minutes
                ],
            )
        )
        return collect_sorted(stream.catch_up(topic.subscribe(spark)))

    assert notices_after(0, 14) == [("alpha", at(0), at(0), 1)]
    assert notices_after(7) == []
