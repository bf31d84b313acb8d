"""Read the feed's tables with their declared schemas, in batch or as streams."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.sources import files

# A dataset is a folder that holds each of these tables as NAME.parquet, which may be a file or a folder.
TABLES = {
    "api_responses": schemas.RESPONSE_SCHEMA,
    "cycle_runs": schemas.CYCLE_RUN_SCHEMA,
    "ticks": schemas.TICK_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "watchlists": schemas.WATCHLIST_SCHEMA,
}

# Spark cannot split a row group, and compressed JSON is slow to parse, so tables of JSON documents are repartitioned
# first if their scan would leave most cores idle.
_DOCUMENT_SCHEMAS = (schemas.RESPONSE_SCHEMA, schemas.MESSAGE_SCHEMA)
_ROW_GROUP_BYTES = 128 * 2**20
_DOCUMENT_BYTES_PER_TASK = 2**18


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of one of ``TABLES`` within a dataset."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``TABLES`` from a dataset."""
    return read_files(spark, get_table_path(data_dir, table_name), TABLES[table_name])


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``TABLES`` from a dataset as a stream."""
    return stream_files(spark, get_table_path(data_dir, table_name), TABLES[table_name])


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in ``schema`` from a file or folder."""
    return _repartition_by_size(
        spark.read.format(file_format).schema(schema).load(path), path, schema
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream files as they arrive in a folder, or replay a single file."""
    # The file source only accepts folders and globs, so wrap a single file's name in a glob pattern.
    parent_dir, file_name = posixpath.split(path)
    source_path = (
        posixpath.join(parent_dir, f"{{{file_name}}}")
        if files.is_file(spark, path)
        else path
    )
    reader = (
        spark.readStream.format(file_format).schema(schema).options(**(options or {}))
    )
    return _repartition_by_size(reader.load(source_path), path, schema)


def _repartition_by_size(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    spark = df.sparkSession
    projected_df = df.select(*schema.names)
    if schema not in _DOCUMENT_SCHEMAS:
        return projected_df
    file_count, total_bytes = files.get_file_count_and_size(spark, path)
    num_splits = max(file_count, total_bytes // _ROW_GROUP_BYTES, 1)
    num_partitions = min(
        total_bytes // _DOCUMENT_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        projected_df.repartition(num_partitions)
        if num_partitions >= 2 * num_splits
        else projected_df
    )
