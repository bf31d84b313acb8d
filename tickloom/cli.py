"""Run the jobs of a market price feed. Places and options come from a settings file.

A job that fails ends the process with an error, so that a scheduler can start it again.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.jobs import backfill, curation, maintenance, publishing
from tickloom.jobs.analytics import (
    create_tables,
    describe_tables,
    record_run,
    run_cycle,
)
from tickloom.jobs.chain import run_end_to_end
from tickloom.plans.directory import discover_queries
from tickloom.session import build_session
from tickloom.settings import Settings, SettingsError
from tickloom.sources.dataset import read_files, stream_files
from tickloom.sources.workspace import get_shared_folder
from tickloom.streaming.ingest import DistinctTicks, start_archive, start_ingest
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

Command = Callable[[SparkSession, Settings, argparse.Namespace], None]

# Each live table, with the sources it follows.
STREAMING_TABLES = {
    "distinct-ticks": (DistinctTicks, ["messages"]),
    "latest-prices": (LatestPrices, ["messages"]),
    "candles": (MinuteCandles, ["messages"]),
    "movers": (WindowMovers, ["messages"]),
    "metrics": (LiveMetrics, ["messages"]),
    "alerts": (PriceAlerts, ["messages"]),
    "traffic": (TopicTraffic, ["messages"]),
    "silent-coins": (SilentCoins, ["messages"]),
    "poller-sessions": (PollerSessions, ["responses"]),
    "deliveries": (DeliveryCheck, ["responses", "messages"]),
}


def init(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Create the metrics table and both leaderboards empty, unless they exist, and show how the store has them."""
    store = settings.store.open(spark)
    create_tables(store, settings.cycle.tables)
    describe_tables(spark, store, settings.cycle.tables).show(100, truncate=False)


def validate(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """File all landed responses as accepted or quarantined, with their bodies and verdicts."""
    publishing.route_responses(settings.responses.read(spark), options.output)


def publish(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Publish all landed responses to the topic, and report how many were rejected."""
    publishing.publish_responses(
        settings.responses.read(spark),
        settings.topic.open(),
        settings.coins.selection(spark),
    )


def pending(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Publish the landed polls that the topic lacks, and record every response's outcome."""
    responses = settings.responses.read(spark)
    selection = settings.coins.selection(spark)
    archived = (
        read_files(spark, options.archive, schemas.MESSAGE_SCHEMA)
        if options.archive
        else None
    )
    outcomes = publishing.publish_pending(
        responses, settings.topic.open(), options.output, archived, selection
    )
    counts = dict(outcomes.groupBy("outcome").count().collect())
    logging.getLogger(__name__).info("Outcomes of the landed polls: %s", counts)
    if "unacknowledged" in counts:
        raise SystemExit(
            f"{counts['unacknowledged']} polls were not acknowledged, and stay pending"
        )


def follow(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Publish responses as they land, each of them once."""
    responses = settings.responses.stream(spark)
    topic = settings.topic.open()
    checkpoint = settings.streams.folder_of("publish")
    selection = settings.coins.selection(spark)
    start_publishing(
        responses, topic, checkpoint, _resolve_trigger(settings, options), selection
    ).awaitTermination()


def ingest(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Stream the topic into the tick table, from where the last run stopped."""
    messages = settings.topic.open().subscribe(spark)
    table = settings.ticks.open()
    history = (
        stream_files(spark, options.history, schemas.TICK_SCHEMA)
        if options.history
        else None
    )
    checkpoint = settings.streams.folder_of("ingest")
    start_ingest(
        messages, table, checkpoint, _resolve_trigger(settings, options), history
    ).awaitTermination()


def archive(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Stream the topic's raw messages into a Parquet folder, for the queries that audit them."""
    messages = settings.topic.open().subscribe(spark)
    checkpoint = settings.streams.folder_of("archive")
    start_archive(
        messages, options.output, checkpoint, _resolve_trigger(settings, options)
    ).awaitTermination()


def quarantine(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """File archived messages as accepted or quarantined, keeping the bytes of those that ingestion loses."""
    publishing.route_messages(
        read_files(spark, options.archive, schemas.MESSAGE_SCHEMA), options.output
    )


def cycle(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run one analytics cycle: append the metrics of the lookback and replace both leaderboards."""
    store = settings.store.open(spark)
    now = options.now or datetime.now(UTC)
    lookback = settings.cycle.lookback
    ticks = settings.ticks.open().read(spark, since=now - lookback)
    run_cycle(
        ticks,
        store,
        now,
        lookback=lookback,
        until=options.until,
        tables=settings.cycle.tables,
    )
    if settings.cycle.runs:
        record_run(spark, settings.cycle.runs, now)


def chain(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Publish, ingest and run one cycle, in a row."""
    report = run_end_to_end(
        settings.responses.read(spark),
        settings.topic.open(),
        settings.ticks.open(),
        settings.streams.folder_of("ingest"),
        settings.store.open(spark),
        options.now,
        selection=settings.coins.selection(spark),
        lookback=settings.cycle.lookback,
        tables=settings.cycle.tables,
    )
    if settings.cycle.runs:
        record_run(spark, settings.cycle.runs, report.now)


def live(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Keep one live table current, straight from the topic or the landed responses."""
    stream, needs = STREAMING_TABLES[options.table]
    sources = [
        (
            settings.responses.stream(spark)
            if need == "responses"
            else settings.topic.open().subscribe(spark)
        )
        for need in needs
    ]
    table = stream(spark, settings.streams.folder_of(options.table))
    table.start(
        *sources, trigger=_resolve_trigger(settings, options)
    ).awaitTermination()


def replay(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Load the metrics of a table of past cycles, keeping one row per coin and time."""
    ticks = settings.ticks.open().read(spark)
    cycles = read_files(spark, options.cycles, schemas.CYCLE_RUN_SCHEMA)
    backfill.load_cycles_idempotently(
        ticks, cycles, options.output, settings.cycle.lookback
    )


def refill(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Refill a lost topic from the tick table."""
    publishing.refill_topic(settings.ticks.open().read(spark), settings.topic.open())


def compact(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Copy the tick table into few large files with typed times, and quarantine the unreadable ticks."""
    maintenance.compact(settings.ticks.open().read(spark), options.output)


def curate(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Copy the ticks that are fit for metrics into a clean table, and quarantine the others with the reason."""
    curation.curate(settings.ticks.open().read(spark), options.output)


def thin(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Copy the tick table, keeping one tick per coin and hour before a cutoff."""
    maintenance.apply_retention(
        settings.ticks.open().read(spark), options.before, options.output
    )


def query(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run a named query over a dataset folder, and print its first rows or save all of them."""
    result = discover_queries()[options.name](spark, options.dataset)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by the docstring of its function."""
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--settings", metavar="FILE", help="the TOML file that says where everything is"
    )
    commands = parser.add_subparsers(title="commands", required=True)

    def add(command: Command, **more) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__, **more
        )
        own.set_defaults(command=command)
        return own

    as_stream, at_time, to_table = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    as_stream.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once all that is there has been consumed",
    )
    at_time.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the time of the cycle; UTC unless it has a zone",
    )
    to_table.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="the folder of the table to write",
    )

    add(init)
    add(validate, parents=[to_table])
    add(publish)
    add(pending, parents=[to_table]).add_argument(
        "--archive",
        metavar="PATH",
        help="messages that were published, but that the broker may no longer hold",
    )
    add(follow, parents=[as_stream])
    add(ingest, parents=[as_stream]).add_argument(
        "--history",
        metavar="PATH",
        help="older ticks to load as well; give it on every start or on none",
    )
    add(archive, parents=[as_stream, to_table])
    add(quarantine, parents=[to_table]).add_argument(
        "archive", help="the folder that the archive command writes"
    )
    add(cycle, parents=[at_time]).add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave out later ticks, to replay a past cycle",
    )
    add(chain, parents=[at_time])
    add(live, parents=[as_stream]).add_argument("table", choices=STREAMING_TABLES)
    add(replay, parents=[to_table]).add_argument(
        "cycles", help="a Parquet table of cycle_id and started_at"
    )
    add(refill)
    add(compact, parents=[to_table])
    add(curate, parents=[to_table])
    add(thin, parents=[to_table]).add_argument(
        "--before", required=True, type=datetime.fromisoformat
    )

    named = add(
        query,
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    named.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    named.add_argument("dataset", help="a folder that holds each table as NAME.parquet")
    named.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the result"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name, by default those of the process."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        settings = Settings.load(options.settings) if options.settings else Settings({})
        spark = build_session(f"tickloom {options.command.__name__}", settings.spark)
        # A job may need this only once a coin turns hot, which is a bad moment to find that it is not set.
        get_shared_folder(spark)
        options.command(spark, settings, options)
    except SettingsError as error:
        parser.error(str(error))


def _resolve_trigger(settings: Settings, options: argparse.Namespace) -> str:
    return AVAILABLE_NOW_TRIGGER if options.catch_up else settings.streams.trigger


def _format_query_list() -> str:
    lines = (
        f"  {name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in discover_queries().items()
    )
    return "\n".join(["queries:", *lines])
