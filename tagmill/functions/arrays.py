"""Small helpers built from Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def add_present(left: Column, right: Column) -> Column:
    """Add two values, ignoring nulls. Return null if both are null."""
    return coalesce(left + right, left, right)


def array_sum(values: Column) -> Column:
    """Sum the non-null doubles in an array, or return null if there are none."""
    return aggregate(values, lit(None).cast("double"), add_present)
