"""Exact medians for groups of any size. Spark's built-in ``median`` buffers a whole group in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series, series_row_number, series_sum
from tickloom.operators.skew import apply_per_series


def with_median_flag(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the keys and values, with ``is_median`` flagging the one or two middle values of each group."""

    def flag_median_rows(series: Series) -> DataFrame:
        ranked = series.with_totals(
            place=series_row_number(), size=series_sum(F.lit(1))
        ).to_frame()
        return ranked.select(
            *keys,
            value_col,
            (2 * F.col("place") - F.col("size")).between(0, 2).alias("is_median")
        )

    return apply_per_series(
        df.select(*keys, value_col), keys, [value_col], flag_median_rows
    )


def flagged_median(value_col: str) -> Column:
    """Return an aggregate expression for the median of a group flagged by ``with_median_flag``."""
    return F.avg(F.when(F.col("is_median"), F.col(value_col)))
