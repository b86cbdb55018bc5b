"""Flattens structs, explodes arrays and renames columns in documents with a Spark schema.

See `tagmill.plans.adhoc.flatten` for the equivalent for documents without a common schema.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _iter_leaf_columns(
    path: str, column: Column, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if not isinstance(data_type, StructType):
        yield path, column
        return
    for field in data_type:
        yield from _iter_leaf_columns(
            f"{path}.{field.name}", column.getField(field.name), field.dataType
        )


def flatten_structs(documents: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns named by dotted path, leaving arrays unchanged.

    Raises `ValueError` if paths collide, such as a field named `a.b` and a field `b` in struct `a`.
    """
    leaves = [
        leaf
        for field in documents.schema
        for leaf in _iter_leaf_columns(
            field.name, _quoted_column(field.name), field.dataType
        )
    ]
    collisions = [
        path for path, count in Counter(path for path, _ in leaves).items() if count > 1
    ]
    if collisions:
        raise ValueError(f"several fields have the same dotted path: {collisions}")
    return documents.select([column.alias(path) for path, column in leaves])


def to_records(documents: DataFrame, position: str = "row_pos") -> DataFrame:
    """Zip and explode the array columns into one row per position, repeating all other columns.

    A document without array columns produces one row. Arrays of unequal length fail the job.
    """
    array_columns = [
        field.name
        for field in documents.schema
        if isinstance(field.dataType, ArrayType)
    ]
    if not array_columns:
        return documents.withColumn(position, lit(0))

    sizes = array(
        [coalesce(array_size(_quoted_column(name)), lit(0)) for name in array_columns]
    )
    zipped_arrays = when(
        array_min(sizes) == array_max(sizes),
        arrays_zip(
            *[
                _quoted_column(name).alias(f"_{index}")
                for index, name in enumerate(array_columns)
            ]
        ),
    ).otherwise(
        raise_error(concat(lit("lists of unequal length: "), sizes.cast("string")))
    )
    item_columns = {
        name: col(f"_items._{index}").alias(name)
        for index, name in enumerate(array_columns)
    }
    exploded_df = documents.select(
        "*", posexplode(zipped_arrays).alias(position, "_items")
    )
    return exploded_df.select(
        *[item_columns.get(name, _quoted_column(name)) for name in documents.columns],
        position,
    )


def rename_paths(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns whose dotted path is a key in `column_mapping` (case-sensitive)."""
    return df.toDF(*[column_mapping.get(path, path) for path in df.columns])
