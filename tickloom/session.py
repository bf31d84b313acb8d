"""Spark session configuration tuned for these jobs. Query results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # INT96 timestamps have no statistics, which would prevent row group pruning for lookback filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "tickloom", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``options`` and ``spark-submit`` settings override ``DEFAULT_SPARK_CONF``.

    The Spark UI is disabled unless enabled in ``options``.
    """
    session_conf = {"spark.ui.enabled": "false", **(options or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=session_conf).getOrCreate()
    )
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
