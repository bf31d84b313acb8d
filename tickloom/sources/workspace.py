"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is kept there outlives any executor. Intermediate steps stay until the application ends, because lazy results may
still read them. Everything else stays for good.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MATERIALIZATION_FOLDER_NAME = f"steps-{uuid.uuid4().hex}"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return spark.sparkContext.getCheckpointDir()


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_application_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/tickloom/{spark.sparkContext.applicationId}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates lineage, avoids recomputation across consumers, and gives the optimizer accurate size statistics.
    Upstream shuffle files are released immediately instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    temp_folder = f"{_get_application_folder(spark)}/{_MATERIALIZATION_FOLDER_NAME}"
    files.create_temp_folder(spark, temp_folder)
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path := f"{temp_folder}/{uuid.uuid4().hex}")
    return spark.read.schema(rows.schema).parquet(path)


def frozen(small_df: DataFrame) -> DataFrame:
    """Collect a small DataFrame and embed its rows in the query plan, so that all consumers see the same data."""
    return small_df.sparkSession.createDataFrame(small_df.toArrow(), small_df.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session SQL setting, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
