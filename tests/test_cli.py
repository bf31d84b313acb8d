"""Tests for the CLI entry points, configured through a settings file as in a deployment."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import at, make_df, messages, collect_sorted, series, ticks
from tickloom import schemas
from tickloom.cli import main
from tickloom.jobs.analytics import read_leaderboards
from tickloom.plans.feed import message_quarantine
from tickloom.plans.schedule import cycle_window_counts
from tickloom.settings import Settings, SettingsError
from tickloom.sources.serving import PASSWORD_ENV_VAR, FolderStore
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import FolderTopic, KafkaTopic
from tickloom.sources.versioned import VersionedTable
from tickloom.streaming.prices import LatestPrices

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "examples" / "settings.toml"
NOW_ARGS = ["--now", "2025-03-05T00:06:00"]
EXPECTED_LEADERBOARDS = [
    ("gainers", 1, "up"),
    ("gainers", 2, "down"),
    ("losers", 1, "down"),
    ("losers", 2, "up"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Write twelve synthetic polls of three coins as JSON Lines and return a function that runs a CLI command."""
    (tmp_path / "responses").mkdir()
    with open(tmp_path / "responses" / "landed.json", "w") as responses_file:
        for poll in range(12):
            prices = {"up": 100 + poll, "down": 100 - poll, "unlisted": 2**poll}
            body = json.dumps(
                [{"id": coin, "current_price": price} for coin, price in prices.items()]
            )
            response = {
                "response_id": poll,
                "poller_id": 1,
                "fetched_at": at(30 * poll).isoformat(),
                "status": 200,
            }
            print(json.dumps(response | {"body": body}), file=responses_file)

    def run_command(
        *args: str,
        store: str = f'folder = "{tmp_path}/served"',
        ticks_path: str = "ticks.parquet",
    ) -> None:
        (tmp_path / "settings.toml").write_text(f"""
            responses = {{ path = "{tmp_path}/responses", format = "json" }}
            coins = {{ ids = ["up", "down"] }}
            topic = {{ folder = "{tmp_path}/topic" }}
            ticks = {{ path = "{tmp_path}/{ticks_path}" }}
            cycle = {{ runs = "{tmp_path}/cycle_runs.parquet" }}
            streams = {{ folder = "{tmp_path}/streams" }}
            store = {{ {store} }}
        """)
        main(["--settings", f"{tmp_path}/settings.toml", *args])

    return run_command


def test_follow_ingest_and_cycle_run_in_sequence(spark, run, tmp_path, caplog):
    run("follow", "--catch-up")
    run("ingest", "--catch-up")
    run("cycle", *NOW_ARGS)
    assert (
        collect_sorted(
            read_leaderboards(FolderStore(spark, f"{tmp_path}/served")),
            "board",
            "rank",
            "id",
        )
        == EXPECTED_LEADERBOARDS
    )
    assert "24 metric rows" in caplog.text


def test_deployment_directory_is_queryable_as_dataset(spark, run, tmp_path):
    run("chain", *NOW_ARGS)
    FolderTopic(f"{tmp_path}/topic").archive(messages(spark, [b"made-up junk"]))
    run("archive", "--catch-up", "--output", f"{tmp_path}/topic_messages.parquet")
    assert collect_sorted(
        cycle_window_counts(spark, str(tmp_path)), "started_at", "tick_count"
    ) == [(at(360), 24)]
    assert message_quarantine(spark, str(tmp_path)).count() == 13

    run(
        "quarantine",
        f"{tmp_path}/topic_messages.parquet",
        "--output",
        f"{tmp_path}/filed",
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/filed/outcome=quarantined"), "value"
    ) == [(b"made-up junk",)]


def test_chain_requires_password_and_writes_to_database(
    spark, run, tmp_path, monkeypatch
):
    store_config = (
        f'url = "jdbc:derby:memory:{tmp_path.name};create=true", user = "analytics"'
    )
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(LookupError, match=PASSWORD_ENV_VAR):
        run("chain", *NOW_ARGS, store=store_config)
    assert not (tmp_path / "topic").exists()

    # Dummy password for testing only.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-real-one")
    run("chain", *NOW_ARGS, store=store_config)
    database = Settings.load(f"{tmp_path}/settings.toml").store.open(spark)
    assert (
        collect_sorted(read_leaderboards(database), "board", "rank", "id")
        == EXPECTED_LEADERBOARDS
    )


def test_live_tables_and_maintenance_commands(spark, run, tmp_path):
    run("publish")
    run("live", "latest-prices", "--catch-up")
    prices_df = LatestPrices(spark, f"{tmp_path}/streams/latest-prices").read()
    assert collect_sorted(prices_df, "id", "price") == [("down", 89.0), ("up", 111.0)]

    run("ingest", "--catch-up")
    make_df(spark, schemas.CYCLE_RUN_SCHEMA, [(1, at(60))]).write.parquet(
        f"{tmp_path}/cycles"
    )
    run("replay", f"{tmp_path}/cycles", "--output", f"{tmp_path}/metrics")
    run("compact", "--output", f"{tmp_path}/compact")
    run("thin", "--before", "2025-03-06", "--output", f"{tmp_path}/thin")
    run("curate", "--output", f"{tmp_path}/curated")
    assert VersionedTable(spark, f"{tmp_path}/metrics").read().count() == 6
    assert [
        spark.read.parquet(f"{tmp_path}/{name}/ticks").count()
        for name in ("compact", "thin", "curated")
    ] == [24, 2, 24]

    run("refill")
    run("ingest", "--catch-up")
    assert TickTable(f"{tmp_path}/ticks.parquet").read(spark).count() == 48


def test_cycle_prunes_earlier_date_partitions_of_compacted_table(spark, run, tmp_path):
    old_ticks = series("old", [1.0, 1.0], start=-3 * 86_400, step=86_400)
    ticks(
        spark,
        old_ticks,
        series("up", range(100, 112)),
        series("down", range(100, 88, -1)),
    ).write.parquet(f"{tmp_path}/flat")
    run("compact", "--output", f"{tmp_path}/compact", ticks_path="flat")
    (old_partition_file,) = tmp_path.glob(
        "compact/ticks/tick_date=2025-03-03/*.parquet"
    )
    old_partition_file.write_bytes(b"corrupted for the test")
    run("cycle", *NOW_ARGS, ticks_path="compact/ticks")
    assert (
        collect_sorted(
            read_leaderboards(FolderStore(spark, f"{tmp_path}/served")),
            "board",
            "rank",
            "id",
        )
        == EXPECTED_LEADERBOARDS
    )


def test_polls_stay_pending_until_acknowledged_and_are_published_once(
    spark, run, tmp_path, monkeypatch
):
    def count_outcomes() -> list[tuple]:
        return collect_sorted(
            spark.read.parquet(f"{tmp_path}/polls/outcomes")
            .groupBy("outcome", "record_count")
            .count()
        )

    with monkeypatch.context() as patch, pytest.raises(
        SystemExit, match="12 polls were not acknowledged"
    ):
        patch.setattr(
            FolderTopic,
            "publish",
            lambda _, df: df.selectExpr("raise_error('made-up timeout')").first(),
        )
        run("pending", "--output", f"{tmp_path}/polls")
    assert count_outcomes() == [("unacknowledged", None, 12)]
    for expected in [("published", 2, 12), ("on_topic", None, 12)]:
        run("pending", "--output", f"{tmp_path}/polls")
        assert count_outcomes() == [expected]
    assert FolderTopic(f"{tmp_path}/topic").read(spark).count() == 12


def test_init_makes_serving_tables_readable_before_first_cycle(spark, run, tmp_path):
    run("init")
    assert (
        collect_sorted(read_leaderboards(FolderStore(spark, f"{tmp_path}/served")))
        == []
    )


def test_validate_quarantines_rejected_responses(spark, run, tmp_path):
    throttled = {
        "response_id": 99,
        "poller_id": 1,
        "fetched_at": at(0).isoformat(),
        "status": 429,
        "body": "slow down",
    }
    (tmp_path / "responses" / "throttled.json").write_text(json.dumps(throttled))
    run("validate", "--output", f"{tmp_path}/filed")
    quarantine_df = spark.read.parquet(f"{tmp_path}/filed/outcome=quarantined")
    assert collect_sorted(quarantine_df, "body", "verdict") == [
        ("slow down", "http_error")
    ]


def test_ingest_propagates_streaming_query_failure(run, tmp_path):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "broken.parquet").write_bytes(b"corrupted for the test")
    with pytest.raises(StreamingQueryException):
        run("ingest")


def test_named_query_runs_without_settings(spark, small_dataset, tmp_path):
    main(["query", "top_movers", small_dataset, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10


def test_error_message_names_missing_settings_section(spark, capsys):
    with pytest.raises(SystemExit):
        main(["publish"])
    assert "[responses]" in capsys.readouterr().err


@pytest.mark.parametrize(
    "sections",
    [
        {"tick": {}},
        {"ticks": {}},
        {"ticks": {"path": "a", "paht": "b"}},
        {"topic": {"servers": "broker:9092"}},
    ],
)
def test_invalid_settings_are_rejected(sections):
    with pytest.raises(SettingsError):
        Settings(sections)


def test_example_settings_are_valid():
    settings = Settings.load(str(EXAMPLE_SETTINGS_PATH))
    assert isinstance(settings.topic.open(), KafkaTopic)
    assert (settings.streams.trigger, settings.cycle.lookback.seconds) == (
        "30 seconds",
        420,
    )
