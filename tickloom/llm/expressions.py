"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order functions.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def hash_partition_id(key: str, n_partitions: Column | int, seed: int = 0) -> Column:
    """Assign each row to one of ``n_partitions`` partitions by hashing ``key``."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_partitions)).cast("int")


def index_sequence(stop: Column | int) -> Column:
    """Return the array ``0, 1, ..., stop - 1``. ``stop`` must be positive."""
    return F.sequence(F.lit(0), (F.lit(stop) - 1).cast("int"))
