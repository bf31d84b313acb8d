"""Run inherently sequential calculations in Python over Arrow batches sorted by Spark."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.tasks import repartition_by_row_count

_BATCH_ROWS = 10_000


def register_pickle_by_value() -> None:
    """Pickle this library's functions by value so it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def flat_map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_ddl: str,
    row_count: int = 0,
) -> DataFrame:
    """Apply ``func`` to each sorted group and return the group keys with each row it yields.

    ``func`` receives tuples of ``value_cols``, which must be non-null, in ascending order. ``output_ddl`` is the schema
    of the yielded rows. Rows are streamed, so a group is never held in memory and many small groups cost no more than
    a few large ones. Each group runs in a single task, so the caller must choose keys that bound the group size.
    If ``row_count`` is given, partitions are sized for that total number of rows.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_to_python_list, batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(records, get_key)
            for result in func(map(get_values, group))
        )
        for chunk in batched(results, _BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    register_pickle_by_value()
    partitioned_df = repartition_by_row_count(
        df.select(*keys, *value_cols).repartition(*keys), keys, row_count
    )
    return partitioned_df.sortWithinPartitions(*keys, *value_cols).mapInArrow(
        process_partition, schema
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list.

    NumPy is several times faster but turns nulls into NaN, so it is only used for arrays without nulls.
    """
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )
