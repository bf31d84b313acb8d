"""Shared column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is not inlined into downstream filters.

    Predicate pushdown through a projection inlines the projected expression, which would parse the same text once per
    condition. The optimizer never pushes a filter below a generator whose output the filter references.
    """
    return F.explode(F.array(expr))


def latest(value_col: str, time_col: str = "timestamp") -> Column:
    """Aggregate: return the value at the latest time, breaking ties by highest value."""
    return F.max(F.struct(time_col, value_col))[value_col]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
