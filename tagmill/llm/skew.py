"""Skew-resistant join and running total for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from tagmill.sinks.scratch import materialize


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join `df` to `lookup_df`, which must have one row per join key.

    Rows are salted by hashing the `salt_by` column. Each lookup row is replicated only for the
    salts that occur with its key, so hot keys spread across tasks without inflating rare keys.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def with_offsets(
    df: DataFrame, key: str, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add `offset`, the sum of `value_column` over preceding rows with the same non-null `key`.

    Rows are range-partitioned evenly. One window sums within each partition and another sums the
    partition totals, so the result is independent of the partition boundaries.
    """
    partitioned_df = df.repartitionByRange(key, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_column)

    totals_df = partitioned_df.groupBy(key, "_range").agg(
        F.sum(value_column).alias(value_column)
    )
    partition_offset = sum_preceding(Window.partitionBy(key).orderBy("_range"))
    local_offset = sum_preceding(Window.partitionBy(key, "_range").orderBy(*order_by))
    joined_df = partitioned_df.join(
        totals_df.select(key, "_range", partition_offset.alias("_start")),
        [key, "_range"],
    )
    return joined_df.withColumn("offset", col("_start") + local_offset).drop(
        "_range", "_start"
    )
