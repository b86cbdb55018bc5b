"""Latest-row and top-N selection per key. Map-side reduction avoids skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to `order_by`, keeping all columns."""
    non_key_columns = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*non_key_columns), struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key sorted by `order_by`, numbered from 1 in `rank_column`.

    Spark applies the limit both before and after the shuffle (`WindowGroupLimit`).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
