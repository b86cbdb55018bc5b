"""Sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2^14 registers take at most 16 KB and have a standard error below 1%.
_LOG_REGISTERS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of non-null values, hashed first so empty strings are counted."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _LOG_REGISTERS)
