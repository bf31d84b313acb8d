"""Plain Parquet tables that are fully overwritten on every run. Any Parquet reader sees only the latest version."""

import posixpath
import uuid

from pyspark.sql import DataFrame

from tickloom.functions.time import utc_date
from tickloom.sources import files
from tickloom.sources.workspace import setting

DATE_COLUMN = "tick_date"


def write_by_date(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write large files partitioned by the UTC date of ``timestamp``, sorted by time so lookbacks can skip data."""
    dated_df = df.withColumn(DATE_COLUMN, utc_date("timestamp")).hint(
        "rebalance", DATE_COLUMN
    )
    # Spark's default Parquet timestamp type (INT96) has no min/max statistics.
    with setting(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        dated_df.sortWithinPartitions(DATE_COLUMN, "timestamp").write.parquet(
            path, mode, DATE_COLUMN
        )


def replace_table(
    df: DataFrame, folder: str, name: str, *, by_date: bool = False
) -> DataFrame:
    """Replace the table at ``folder/name`` with ``df`` and read it back.

    The previous table stays in place until the new one is fully written, so ``df`` may be derived from it. It is then
    moved to ``folder/_replaced`` as a backup, where it is hidden from readers and can be restored.
    """
    spark = df.sparkSession
    path = posixpath.join(folder, name)
    staging, backup = (
        posixpath.join(folder, kind, f"{name}-{uuid.uuid4().hex}")
        for kind in ("_drafts", "_replaced")
    )
    if by_date:
        write_by_date(df, staging)
    else:
        df.hint("rebalance").write.parquet(staging)
    if files.exists(spark, path):
        files.move(spark, path, backup)
    files.move(spark, staging, path)
    spark.catalog.refreshByPath(path)
    return read_written_table(df, path)


def read_written_table(df: DataFrame, path: str) -> DataFrame:
    """Read back the table that ``df`` was written to, preserving its schema even if the table is empty."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
