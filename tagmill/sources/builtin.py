"""Read XML with a fixed schema using Spark's built-in parser, with no Python on the executors.

Use it for trusted input whose schema is declared or can be inferred. The built-in parser drops
fields outside the schema, ignores content after the root element, and is case-insensitive unless
`spark.sql.caseSensitive` is set. `tagmill.sources.documents` has none of these limitations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, btrim, from_xml, lit, nullif, struct
from pyspark.sql.types import StructType

from tagmill.functions.dom import WHITE_SPACE

# Schema for an element's text. With a plain string type, text split by an XML comment would keep
# only its last fragment.
TEXT_FRAGMENTS_SCHEMA = "`#text`: array<string>"

# Attributes map to `@name` and text to `#text`. All leaf values are read as strings.
_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "inferSchema": "false",
    "mode": "FAILFAST",
}
_PRESERVE_WHITESPACE_OPTIONS = {**_OPTIONS, "ignoreSurroundingSpaces": "false"}


def own_text(element: Column) -> Column:
    """Join and trim the text of an element declared with `TEXT_FRAGMENTS_SCHEMA`; null if empty."""
    return nullif(btrim(array_join(element["#text"], ""), lit(WHITE_SPACE)), lit(""))


def read_elements(
    spark: SparkSession,
    paths: str | Sequence[str],
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read each `name` element in the files or globs as a row of `file_name` and a `name` struct.

    Pass the root tag for one row per document, or a record tag to stream through files of any
    size. Declare every repeatable child as an array, or only its last occurrence is kept.
    Without `schema`, an extra pass infers the schema, and all values are trimmed.
    """
    reader = spark.read.format("xml").option("rowTag", name)
    if schema is None:
        elements = reader.options(**_OPTIONS).load(paths)
    else:
        elements = (
            reader.options(**_PRESERVE_WHITESPACE_OPTIONS).schema(schema).load(paths)
        )
    quoted_columns = [f"`{column}`" for column in elements.columns]
    return elements.select("_metadata.file_name", struct(*quoted_columns).alias(name))


def parse_column(
    rows: DataFrame, column: str, root: str, schema: StructType | str
) -> DataFrame:
    """Replace an XML string column with a struct column `root` holding the parsed root element."""
    return rows.withColumn(
        root, from_xml(column, schema, _PRESERVE_WHITESPACE_OPTIONS)
    ).drop(column)
