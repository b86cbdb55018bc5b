"""Explodes nested values into rows without a shuffle, repeating the other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def unnest(
    rows: DataFrame,
    array_column: str,
    position: str,
    item_column: str | None = None,
    outer: bool = False,
) -> DataFrame:
    """Explode `array_column` into one row per element, with its zero-based index in `position`.

    Elements are stored in `item_column`. If it is omitted, they must be structs and are expanded
    into columns. Rows with null or empty arrays are dropped, or kept with nulls if `outer` is set.
    """
    explode_func = "posexplode_outer" if outer else "posexplode"
    exploded_df = rows.selectExpr(
        f"* EXCEPT ({array_column})",
        f"{explode_func}({array_column}) AS ({position}, {item_column or array_column})",
    )
    return (
        exploded_df
        if item_column
        else exploded_df.selectExpr(f"* EXCEPT ({array_column})", f"{array_column}.*")
    )


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for later filters on them.

    Catalyst pushes a filter through a projection by inlining the referenced expressions, so they
    are evaluated more than once. A single-row generator prevents this pushdown.
    """
    other_columns = [f"`{name}`" for name in rows.columns if name not in columns]
    values = struct([column.alias(name) for name, column in columns.items()])
    return rows.select(*other_columns, inline(array(values)))


def flatten(rows: DataFrame, tree: Column, name: str) -> DataFrame:
    """Explode a variant into one row per object member or array element.

    Adds `<name>_pos`, `<name>_key` (null for array elements) and `<name>_value`, which can itself
    be flattened. Scalars and nulls produce no rows.
    """
    exploded_df = rows.sparkSession.tvf.variant_explode(col("_flattened").outer())
    exploded_df = exploded_df.toDF(f"{name}_pos", f"{name}_key", f"{name}_value")
    return (
        rows.withColumn("_flattened", tree).lateralJoin(exploded_df).drop("_flattened")
    )
