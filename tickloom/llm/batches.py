"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.walks import register_pickle_by_value

# Maps a record batch to its output columns, as Arrow arrays, NumPy arrays or lists.
Kernel = Callable[[pa.RecordBatch], Sequence]

# Small enough that arrays with one element per byte of text fit in the CPU cache.
SLICE_BYTES = 2**18


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to row slices with about ``slice_bytes`` of data in a non-null string or binary ``column``."""

    def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_bytes(batch[column], slice_bytes)
        )

    return _map_batches(df, slice_batches, kernel, output_ddl)


def apply_to_texts(
    text: Column,
    kernel: Callable[[pa.Array], Sequence],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to non-null ``text`` as an Arrow UDF that returns a struct. Other columns stay in the JVM."""
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        results = (
            list(kernel(texts[row_slice]))
            for row_slice in _slice_by_bytes(texts, slice_bytes)
        )
        return pa.concat_batches(
            [pa.record_batch(cols, schema=arrow_schema) for cols in results]
        ).to_struct_array()

    register_pickle_by_value()
    return F.arrow_udf(apply, schema)(text)


def _slice_by_bytes(values: pa.Array, slice_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    return [
        slice(start, end)
        for start, end in pairwise(run_bounds(end_offsets // slice_bytes).tolist())
    ]


def map_groups(df: DataFrame, key: str, kernel: Kernel, output_ddl: str) -> DataFrame:
    """Group by an integer ``key`` and apply ``kernel`` to batches of complete groups. Callers must bound group size."""

    def rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield pa.concat_batches(buffered)

    return _map_batches(
        df.repartition(key).sortWithinPartitions(key),
        rebatch_by_group,
        kernel,
        output_ddl,
    )


def _map_batches(
    df: DataFrame, rebatch: Callable, kernel: Kernel, output_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(list(kernel(batch)), schema=arrow_schema)

    register_pickle_by_value()
    return df.mapInArrow(map_partition, schema)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all ``columns``, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a non-null string or binary array."""
    _, offsets_buffer, data_buffer = (
        large_binary := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def runs_to_binary(matrix: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack each run of rows delimited by ``bounds`` into one binary value. Defaults to one value per row."""
    bounds = np.arange(len(matrix) + 1) if bounds is None else bounds
    offsets = (bounds * matrix.shape[1] * matrix.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, matrix.tobytes()))],
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code, so that a Python worker loads it only once."""
    register_pickle_by_value()
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object.

    Needed because broadcasts use standard pickle, which serializes classes by reference.
    """

    def __init__(self, model: object):
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
