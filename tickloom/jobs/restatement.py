"""A full-history metrics table that is updated incrementally with new and late-arriving price points.

Metrics look back a fixed number of rows, which can span any length of time. Each row therefore stores its preceding
prices, and each coin has a sentinel row, timestamped after every tick, that holds its latest prices. An update reads
only the affected coins, each starting at its earliest incoming point. If a coin's points arrive in order, only its
sentinel row is read. Of the rows read, only those near a new or increased price are recomputed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.time import DAY, micros
from tickloom.market.metrics import MetricsConfig
from tickloom.market.ticks import to_point_series
from tickloom.operators.series import Derive, Series
from tickloom.sources import pruning
from tickloom.sources.versioned import VersionedTable
from tickloom.sources.workspace import cached

_KEY_COLUMNS = ["id", "timestamp"]

# The sentinel timestamp is beyond the year 9999, so it sorts after every parseable timestamp.
_SENTINEL_MICROS = micros(3_000_000 * DAY)


@dataclass(frozen=True)
class MetricHistory:
    """One row per price point with ``metrics``, and the ``status`` of its last write: ``new``, ``restated`` or null."""

    spark: SparkSession
    folder: str
    metrics: MetricsConfig = MetricsConfig()

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/points", key=_KEY_COLUMNS, time="timestamp"
        )

    def read(self) -> DataFrame:
        """Read all price points, excluding sentinel rows."""
        return _drop_sentinel_rows(self._table.read())

    def read_from(self, start_times: DataFrame, version: int) -> DataFrame:
        """Read the points of each ``id`` in ``start_times`` from its ``since`` timestamp onward, as of ``version``."""
        return _drop_sentinel_rows(
            self._rows_from(start_times, self._table.after(version))
        )

    def update(self, points: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert one price per coin and timestamp, and return the new or restated rows.

        On a key conflict, the higher price is kept. Streaming callers pass their batch ID as ``version``, which makes
        replays idempotent.
        """
        version = self._table.next_version() if version is None else version
        table = self._table.at(version)
        if table.exists():
            with cached(points), cached(_starts(points)) as start_times:
                merged = self._near_news(
                    self._beside_stored(points, self._rows_from(start_times, table))
                )
                with cached(merged.rows) as df:
                    # Materialize the cache first, or the write's multiple consumers would each try to populate it.
                    df.count()
                    table.write(self._changed_rows(merged))
        else:
            # The within-block and block-boundary windows reuse one shuffle, but only if nothing upstream is cached.
            table.write(
                self._measured(to_point_series(points), self._derive).withColumn(
                    "status", F.lit("new")
                )
            )
        return _drop_sentinel_rows(table.written_by(version)).where(
            F.col("status").isNotNull()
        )

    @staticmethod
    def _rows_from(start_times: DataFrame, table: VersionedTable) -> DataFrame:
        return table.read(
            pruning.build_pruning_filter(
                start_times, "id", table.time, table.date_column
            )
        )

    @property
    def _values(self) -> Column:
        return F.array("price", *self.metrics.names)

    def _beside_stored(self, points: DataFrame, stored: DataFrame) -> Series:
        """Merge incoming and stored points, keeping the highest price per key and the previous values in ``stored``."""
        existing = stored.select(
            *_KEY_COLUMNS,
            "price",
            F.struct(self._values.alias("values"), "earlier").alias("stored"),
        )
        combined = to_point_series(
            existing.unionByName(points, allowMissingColumns=True)
        )
        return combined.with_ties_merged(price=F.max("price"), stored=F.max("stored"))

    def _near_news(self, merged: Series) -> Series:
        """Keep points within ``metrics.reach`` rows of a new or increased price (``is_news``) or a block boundary."""
        max_lag = self.metrics.reach
        is_changed = F.isnull("stored") | ~F.col("price").eqNullSafe(
            F.col("stored.values")[0]
        )
        unchanged_count = F.count_if(~F.col("is_news")).over(
            merged.block_window.rowsBetween(-max_lag, max_lag)
        )
        flagged = merged.rows.withColumn("is_news", is_changed).withColumn(
            "is_near", unchanged_count < 2 * max_lag + 1
        )
        return merged.with_rows(flagged.where("is_near").drop("is_near"))

    def _derive(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the metrics, ``earlier`` (the lagged prices they depend on, most recent first) and ``is_last``."""
        lags = (
            F.lag("price", offset).over(window)
            for offset in range(1, self.metrics.reach + 1)
        )
        context = {
            "earlier": F.array_compact(F.array(*lags)),
            "is_last": F.lead("timestamp").over(window).isNull(),
        }
        return self.metrics.derive(df.withColumns(context), window)

    def _measured(
        self, series: Series, derive: Derive, preceding_rows: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``derive`` to ``series`` and append a sentinel row for each coin."""
        return self._closed(
            series.with_neighbours(
                derive, before=self.metrics.reach, after=1, lead_in=preceding_rows
            )
        )

    def _closed(self, df: DataFrame) -> DataFrame:
        """Append a sentinel row after each coin's ``is_last`` row, unless that row is already a sentinel."""
        needs_sentinel = F.col("is_last") & (F.col("timestamp") < _sentinel_timestamp())
        is_sentinel = F.col("closes")
        sentinel_flags = F.when(needs_sentinel, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        last_prices = F.slice(
            F.array_prepend("earlier", F.col("price")), 1, self.metrics.reach
        )
        sentinel = {
            "timestamp": _sentinel_timestamp(),
            "earlier": last_prices,
        } | dict.fromkeys(["price", *self.metrics.names])
        columns = {
            name: F.when(is_sentinel, value).otherwise(F.col(name))
            for name, value in sentinel.items()
        }
        return (
            df.withColumn("closes", F.explode(sentinel_flags))
            .withColumns(columns)
            .drop("is_last", "closes")
        )

    def _changed_rows(self, merged: Series) -> DataFrame:
        """Return rows that are new or differ from the stored row. ``status`` is null if only ``earlier`` changed."""

        def derive(df: DataFrame, window: WindowSpec) -> DataFrame:
            is_affected = F.max("is_news").over(
                window.rowsBetween(-self.metrics.reach, 0)
            )
            return self._derive(df.withColumn("sees_news", is_affected), window)

        # Unaffected rows are not rewritten. They only supply lagged prices, and their own windows may be incomplete.
        affected = (
            self._measured(merged, derive, _get_preceding_prices(merged.rows))
            .where("sees_news")
            .drop("is_news", "sees_news")
        )
        status = F.when(F.col("stored").isNull(), "new").when(
            self._values != F.col("stored.values"), "restated"
        )
        is_changed = F.col("status").isNotNull() | (
            F.col("earlier") != F.col("stored.earlier")
        )
        return affected.withColumn("status", status).where(is_changed).drop("stored")


def _starts(points: DataFrame) -> DataFrame:
    """Return the earliest timestamp per coin as ``since``."""
    # Rebalance: if the result stayed partitioned by coin, AQE could not split skewed partitions in downstream joins.
    return points.groupBy("id").agg(F.min("timestamp").alias("since")).hint("rebalance")


def _get_preceding_prices(merged: DataFrame) -> DataFrame:
    """Return the prices before each coin's first point in ``merged``, with their ``age``, from its first stored row."""
    stored = merged.where(F.col("stored").isNotNull())
    preceding = stored.groupBy("id").agg(
        F.min_by("stored.earlier", "timestamp").alias("earlier")
    )
    return preceding.select("id", F.posexplode("earlier").alias("age", "price"))


def _sentinel_timestamp() -> Column:
    return F.timestamp_micros(F.lit(_SENTINEL_MICROS)).alias("timestamp")


def _drop_sentinel_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp") < _sentinel_timestamp()).drop("earlier")
