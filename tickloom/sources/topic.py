"""Kafka and file-based implementations of the topic that carries one unkeyed message per poll."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom import schemas
from tickloom.sources import files
from tickloom.sources.dataset import stream_files

ACK_TIMEOUT_SECONDS = 10


class Topic(Protocol):
    """A message log that batch and streaming jobs can publish to, and that streams can subscribe to."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest, using ``schemas.MESSAGE_SCHEMA``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic, using ``schemas.MESSAGE_SCHEMA``."""

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the ``value`` of every row."""

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that publishes the ``value`` of every row."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, e.g. ``maxOffsetsPerTrigger`` or ``minPartitions``. A write fails
    if any of its messages is not acknowledged by the broker within ``ack_seconds``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    ack_seconds: float = ACK_TIMEOUT_SECONDS

    @property
    def read_options(self) -> dict[str, str]:
        """Consumer options that start at the earliest offset and tolerate data loss on the broker."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @property
    def write_options(self) -> dict[str, str]:
        """Producer options that require acks from all in-sync replicas. The timeouts allow for one lost request."""
        timeout_ms = round(self.ack_seconds * 1000)
        timeouts = {
            "delivery.timeout": timeout_ms,
            "max.block": timeout_ms,
            "request.timeout": timeout_ms // 2,
        }
        defaults = {
            "kafka.acks": "all",
            **{f"kafka.{name}.ms": str(timeout) for name, timeout in timeouts.items()},
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **defaults,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        # Set minPartitions so that even a single-partition topic is parsed on all cores.
        options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.read_options,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select("value").write.format("kafka").options(
            **self.write_options
        ).save()

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            messages_df.select("value")
            .writeStream.format("kafka")
            .options(**self.write_options)
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka connector records to ``schemas.MESSAGE_SCHEMA``."""
    return records_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, used as an archive or when no broker is available.

    Messages published here get a ``broker_time``, but no partition or offset. They are acknowledged when their
    files are committed. ``options`` are passed through to the file source, e.g. ``maxFilesPerTrigger``.
    """

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, schemas.MESSAGE_SCHEMA, options=self.options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            return spark.createDataFrame([], schemas.MESSAGE_SCHEMA).limit(0)
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self.path)

    def archive(self, messages_df: DataFrame) -> None:
        """Append messages already accepted by a broker, preserving their partitions, offsets and timestamps."""
        if files.exists(messages_df.sparkSession, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"A stream publishes to {self.path}, so readers would not see files added beside it"
            )
        messages_df.write.mode("append").parquet(self.path)

    def publish(self, messages_df: DataFrame) -> None:
        self.archive(_add_broker_time(messages_df))

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        return (
            _add_broker_time(messages_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )


def _add_broker_time(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(F.current_timestamp().alias("broker_time"), "value")
