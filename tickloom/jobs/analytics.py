"""Analytics cycle: compute metrics and both leaderboards from recent ticks and write them to the serving store."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.time import format_time, timestamp_literal
from tickloom.market.boards import GAINERS, LOSERS, build_leaderboards
from tickloom.market.metrics import (
    METRIC_TABLE_COLUMNS,
    build_metrics_report,
    with_metrics,
)
from tickloom.market.ticks import LOOKBACK, get_recent_prices
from tickloom.sources.serving import Store
from tickloom.sources.workspace import cached, frozen

log = logging.getLogger(__name__)

_REPORT_COLUMN_WIDTH = 40


@dataclass(frozen=True)
class ServingTables:
    """The names of the three tables that a cycle writes."""

    metrics: str = "crypto_table"
    gainers: str = "top_5_gainers"
    losers: str = "top_5_losers"

    @property
    def boards(self) -> dict[str, str]:
        """Mapping of leaderboard name to table name."""
        return {GAINERS: self.gainers, LOSERS: self.losers}


@dataclass(frozen=True)
class CycleReport:
    """Summary of an analytics cycle. ``str()`` formats it as a report for operators."""

    now: datetime
    row_count: int = 0
    first_rows: Sequence[Row] = ()
    gainers: Sequence[Row] = ()
    losers: Sequence[Row] = ()

    def __str__(self) -> str:
        if not self.row_count:
            return (
                f"Cycle at {self.now}: no ticks in the lookback, so nothing was written"
            )
        sections = {
            "Oldest rows": self.first_rows,
            "Gainers": self.gainers,
            "Losers": self.losers,
        }
        tables = (
            f"{title}:\n{_format_table(rows)}" for title, rows in sections.items()
        )
        return "\n".join(
            [f"Cycle at {self.now}: {self.row_count} metric rows", *tables]
        )


def run_cycle(
    ticks: DataFrame,
    store: Store,
    now: datetime | None = None,
    *,
    lookback: timedelta = LOOKBACK,
    until: datetime | None = None,
    tables: ServingTables = ServingTables(),
) -> CycleReport:
    """Append metrics for the lookback window and overwrite both leaderboards. Write nothing if the window is empty.

    ``now`` defaults to the current time, read once so that all outputs cover the same ticks. To replay a past
    cycle, also set ``until`` to that cycle's ``now``.
    """
    report = CycleReport(now or datetime.now(UTC))
    with cached(get_recent_prices(ticks, report.now, lookback, until)) as prices:
        if row_count := prices.count():
            leaderboards = _write_serving_tables(prices, store, tables)
            first_rows = (
                build_metrics_report(prices)
                .withColumn("timestamp", format_time("timestamp"))
                .collect()
            )
            report = CycleReport(
                report.now,
                row_count,
                first_rows,
                leaderboards[GAINERS],
                leaderboards[LOSERS],
            )
    log.info("%s", report)
    return report


def record_run(spark: SparkSession, path: str, now: datetime) -> None:
    """Append a cycle record with a random ID to the run history table at ``path``, which schedule audits read."""
    cycle_id = F.xxhash64(F.lit(uuid.uuid4().hex))
    run = (
        spark.range(1, numPartitions=1)
        .select(cycle_id, timestamp_literal(now))
        .toDF(*schemas.CYCLE_RUN_SCHEMA.names)
    )
    run.write.mode("append").parquet(path)


def create_leaderboards(store: Store, tables: ServingTables = ServingTables()) -> None:
    """Create empty leaderboard tables if they do not exist, so they can be queried before the first cycle."""
    for table in tables.boards.values():
        store.create(table, schemas.LEADERBOARD_SCHEMA)


def create_tables(store: Store, tables: ServingTables = ServingTables()) -> None:
    """Create the three serving tables if they do not exist."""
    store.create(tables.metrics, schemas.METRICS_SCHEMA)
    create_leaderboards(store, tables)


def describe_tables(
    spark: SparkSession, store: Store, tables: ServingTables = ServingTables()
) -> DataFrame:
    """Return the store's metadata for each column of the three serving tables, with the table's row count."""
    columns = []
    for label, table in asdict(tables).items():
        schema, row_count = store.describe(table)
        for position, field in enumerate(schema, 1):
            columns.append(
                (
                    label,
                    position,
                    field.name.lower(),
                    field.dataType.simpleString(),
                    field.nullable,
                    row_count,
                )
            )
    ddl = "served_table string, position int, column_name string, data_type string, nullable boolean, row_count long"
    return spark.createDataFrame(columns, ddl)


def read_leaderboards(
    store: Store, tables: ServingTables = ServingTables()
) -> DataFrame:
    """Return the union of both leaderboard tables, with a ``board`` column identifying the source."""
    leaderboards = [
        store.read(table).select(F.lit(name).alias("board"), "*")
        for name, table in tables.boards.items()
    ]
    return leaderboards[0].unionByName(leaderboards[1])


def _write_serving_tables(
    prices: DataFrame, store: Store, tables: ServingTables
) -> dict[str, list[Row]]:
    """Write the three serving tables and return the rows of each leaderboard."""
    entries = frozen(
        build_leaderboards(prices).select("board", *schemas.LEADERBOARD_SCHEMA.names)
    )
    boards = {
        name: entries.where(F.col("board") == name).drop("board")
        for name in tables.boards
    }

    # Cache the metrics so they are computed across the cluster, not by the few writer tasks that hold a connection.
    with cached(with_metrics(prices).select(*METRIC_TABLE_COLUMNS)) as metrics:
        store.write(
            append={tables.metrics: metrics},
            replace={tables.boards[name]: boards[name] for name in boards},
        )
    return {name: sorted(board.collect()) for name, board in boards.items()}


def _format_table(rows: Sequence[Row]) -> str:
    table = pd.DataFrame([row.asDict() for row in rows], dtype=object)
    return (
        table.to_string(index=False, max_colwidth=_REPORT_COLUMN_WIDTH)
        if rows
        else "(none)"
    )
