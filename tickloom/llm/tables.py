"""Column definitions and readers for the text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.dataset import get_table_path

TABLE_COLUMNS = {
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id", "toxic"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_COLUMNS`` from ``<data_dir>/<name>.parquet``."""
    return select_table_columns(
        spark.read.parquet(get_table_path(data_dir, name)), name
    )


def select_table_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of ``df`` that are defined for table ``name``."""
    return df.select(
        *(column for column in TABLE_COLUMNS[name] if column in df.columns)
    )
