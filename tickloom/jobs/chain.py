"""Run publishing, ingestion and analytics in sequence, for backfills and small deployments."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.feed.responses import CoinSelection
from tickloom.jobs.analytics import CycleReport, ServingTables, run_cycle
from tickloom.jobs.publishing import publish_responses
from tickloom.market.ticks import LOOKBACK
from tickloom.sources.serving import Store
from tickloom.sources.tick_table import TickTable
from tickloom.sources.topic import Topic
from tickloom.streaming.ingest import start_ingest
from tickloom.streaming.runner import AVAILABLE_NOW_TRIGGER


def run_end_to_end(
    responses: DataFrame,
    topic: Topic,
    table: TickTable,
    checkpoint: str,
    store: Store,
    now: datetime | None = None,
    *,
    selection: CoinSelection = CoinSelection(),
    lookback: timedelta = LOOKBACK,
    tables: ServingTables = ServingTables(),
) -> CycleReport:
    """Publish ``responses``, ingest all available topic messages, and run one analytics cycle on the tick table."""
    spark = responses.sparkSession
    publish_responses(responses, topic, selection)
    start_ingest(
        topic.subscribe(spark), table, checkpoint, AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    now = now or datetime.now(UTC)
    return run_cycle(
        table.read(spark, since=now - lookback),
        store,
        now,
        lookback=lookback,
        tables=tables,
    )
