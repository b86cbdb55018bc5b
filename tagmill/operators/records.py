"""Stores complete element trees of any size and extracts fields from them.

Trees are stored as variants, which are limited to 1,000 nesting levels, 128 MB and 20 million
characters per string. Trees that exceed these limits fall back to JSON text in `<name>_json`, with
a null variant. Reads return the same values from either representation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from tagmill.functions.dom import element_from_json
from tagmill.functions.fields import Field, struct_of
from tagmill.operators.lateral import with_columns_no_pushdown

_ALL_VARIANT_METADATA = {"all_fit": True}


def json_column(name: str) -> str:
    """Return the name of the JSON fallback column for the variant column `name`."""
    return f"{name}_json"


def stored_columns(*names: str) -> list[str]:
    """Return the variant column names, each followed by its `json_column`."""
    return [column for name in names for column in (name, json_column(name))]


def store_trees(rows: DataFrame, *names: str) -> DataFrame:
    """Parse JSON columns into variants, adding a fallback `json_column` for each."""
    json_df = rows.withColumns({json_column(name): col(name) for name in names})
    parsed_df = with_columns_no_pushdown(
        json_df, **{name: try_parse_json(name) for name in names}
    )
    fallback_columns = {
        json_column(n): when(isnull(n), col(json_column(n))) for n in names
    }
    return parsed_df.withColumns(fallback_columns).select(*json_df.columns)


def tree_json(name: str) -> Column:
    """Return a stored tree as JSON."""
    return coalesce(to_json(name), json_column(name))


def has_json_fallback(rows: DataFrame, name: str) -> bool:
    """Check whether any tree is stored as JSON. For Parquet, footer statistics can answer this."""
    fallback_column = json_column(name)
    if (
        fallback_column not in rows.columns
        or rows.schema[fallback_column].metadata == _ALL_VARIANT_METADATA
    ):
        return False
    return rows.where(isnotnull(fallback_column)).count() > 0


def mark_all_variant(rows: DataFrame, *names: str) -> DataFrame:
    """Mark `names` as variant-only in schema metadata so readers skip the JSON fallback check."""
    null_string = lit(None).cast("string")
    fallback_columns = [
        null_string.alias(json_column(name), metadata=_ALL_VARIANT_METADATA)
        for name in names
    ]
    return rows.drop(*map(json_column, names)).select("*", *fallback_columns)


def field_from_json(json_text: Column | str, field: Field) -> Column:
    """Extract `field` from JSON trees of any size and depth, returning null for invalid JSON."""
    arrow_type = to_arrow_type(field.data_type)
    read_field = field.read

    def read_batch(texts: pa.Array) -> pa.Array:
        elements = (element_from_json(text.as_py()) for text in texts)
        return pa.array(
            [None if element is None else read_field(element) for element in elements],
            arrow_type,
        )

    return arrow_udf(read_batch, field.data_type)(json_text)


def read_trees(rows: DataFrame, name: str, /, **fields: Field) -> DataFrame:
    """Extract `fields` from the trees stored in the column `name` and add them as columns.

    A Python UDF is used only if there are trees that Spark's variant functions cannot read.
    """
    field_exprs = {
        column: field.from_tree(col(name)) for column, field in fields.items()
    }
    if has_json_fallback(rows, name):
        rows = rows.withColumn(
            "_unfit", field_from_json(json_column(name), struct_of(**fields))
        )
        fallback = col("_unfit")
        field_exprs = {
            n: when(fallback.isNull(), expr).otherwise(fallback[n])
            for n, expr in field_exprs.items()
        }
    return with_columns_no_pushdown(rows, **field_exprs).drop("_unfit")
