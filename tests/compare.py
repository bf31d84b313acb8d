"""Compare tables as multisets of rows, with a tolerance for floating-point noise."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.dataset import TABLES, get_table_path


def open_dataset(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-6,
) -> None:
    """Assert that column names, types and rows match in any row order, with a relative ``tolerance`` for floats."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_values, expected_values = (
            table[name].to_numpy() for table in (actual, expected)
        )
        is_null, should_be_null = (
            table[name].is_null().to_numpy() for table in (actual, expected)
        )
        if pa.types.is_floating(actual[name].type):
            is_equal = np.isclose(
                actual_values, expected_values, rtol=tolerance, atol=0, equal_nan=True
            )
        else:
            is_equal = actual_values == expected_values
        mismatches = np.flatnonzero((is_null != should_be_null) | ~(is_equal | is_null))
        examples = [
            table.take(mismatches[:2]).to_pylist() for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows: {examples[0]} instead of {examples[1]}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the floats cast to float32 so rounding error rarely affects the order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, types)))
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        column.cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate([*exact_columns, *float_columns])
        }
    )
    return table.take(
        pa.compute.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
