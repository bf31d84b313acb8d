"""The append-only Parquet table that the ingest stream writes and the analytics cycle reads."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.columns import alias_columns
from tickloom.functions.time import as_utc, parse_time, utc_date, utc_hour
from tickloom.sources import files


@dataclass(frozen=True)
class TickTable:
    """Raw ticks, partitioned by UTC date so that lookback queries avoid scanning the full history.

    If daily partitions are too large to scan every few minutes, set ``by_hour`` to also partition by hour, at the cost
    of more files. The partition layout is fixed by the first write, and readers discover it automatically.

    Readers use the stream's commit log, so they never see an incomplete batch. For the same reason they ignore files
    from any other writer, so backfill historical ticks through the stream.
    """

    path: str
    by_hour: bool = False

    def writer(self, ticks_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that appends ticks. Unparseable timestamps go to the null partition."""
        tick_time = parse_time(F.col("timestamp"))
        partition_cols = {"tick_date": utc_date(tick_time)} | (
            {"tick_hour": utc_hour(tick_time)} if self.by_hour else {}
        )
        output_df = ticks_df.select(
            *schemas.TICK_COLUMNS, *alias_columns(partition_cols)
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy(*partition_cols)
            .option("path", self.path)
        )

    def has_batches(self, spark: SparkSession) -> bool:
        """Return whether a stream has committed any batches to the table."""
        return bool(
            files.list_names(spark, f"{self.path}/_spark_metadata/[0-9]*", last=1)
        )

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read committed ticks, pruning partitions that end before ``since``. Unpartitioned tables are read in full.

        Also supports the tables written by compaction, retention and curation, whose timestamps are already parsed.
        """
        ticks_df = spark.read.schema(self._schema(spark)).parquet(self.path)
        if since is not None and "tick_date" in ticks_df.columns:
            tick_date = F.col("tick_date")
            since_utc = as_utc(since)
            ticks_df = ticks_df.where(tick_date >= since_utc.date())
            if "tick_hour" in ticks_df.columns:
                ticks_df = ticks_df.where(
                    (tick_date > since_utc.date())
                    | (F.col("tick_hour") >= since_utc.hour)
                )
        return ticks_df.select(*schemas.TICK_COLUMNS)

    def _schema(self, spark: SparkSession) -> StructType:
        """Return the tick schema with the stored ``timestamp`` type, defaulting to string if there are no files."""
        if self.has_batches(spark):
            return schemas.TICK_SCHEMA
        try:
            timestamp_field = spark.read.parquet(self.path).schema["timestamp"]
        except AnalysisException:
            return schemas.TICK_SCHEMA
        return StructType([timestamp_field, *schemas.TICK_SCHEMA[1:]])
