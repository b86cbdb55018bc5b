"""Add expensive computed columns to a DataFrame, regardless of its existing column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of `struct_expr` to `df` as columns, replacing any with the same name.

    The struct is wrapped in a generator, which acts as an optimizer barrier. This ensures it is
    evaluated once per row rather than once for every field or downstream filter that references it.
    """
    temp_column = "_result"
    while temp_column in map(str.lower, df.columns):
        temp_column += "_"
    with_struct = df.withColumn(temp_column, explode(array(struct_expr)))
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)
