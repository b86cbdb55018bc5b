"""Projects record trees to typed columns from a list of names, paths and types."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, parse_json, raise_error, when

from tagmill.functions import casts
from tagmill.functions.fields import TEXT, TREE, Field, attribute, first, nth_child
from tagmill.operators.records import read_trees, stored_columns


class Projection(NamedTuple):
    """A column to extract.

    `path` lists child names, each optionally followed by a position, and may end in an `@name`:
    `("author", 1)` is the second author's text and `("price", "@currency")` an attribute of the
    first price. `data_type` is `string`, `double`, `date`, `timestamp_ntz` (offset dropped),
    `timestamp` (offset applied), or `variant` for the whole subtree.
    """

    name: str
    path: Sequence[str | int]
    data_type: str = "string"

    def field(self) -> Field:
        """Build the field that extracts this column's text, or its subtree as JSON."""
        field = TREE if self.data_type == "variant" else TEXT
        position = 0
        for key in reversed(self.path):
            if isinstance(key, int):
                position = key
            elif key.startswith("@"):
                field = attribute(key[1:])
            elif key != "#text":
                field = (
                    nth_child(key, position, field) if position else first(key, field)
                )
                position = 0
        return field


def text_fields(projections: Sequence[Projection]) -> dict[str, Field]:
    """Validate projection types and map each column name to the field that extracts its text."""
    unknown_types = {projection.data_type for projection in projections} - {
        "variant",
        *casts.CASTS_BY_TYPE,
    }
    if unknown_types:
        raise ValueError(f"unknown column types: {sorted(unknown_types)}")
    return {projection.name: projection.field() for projection in projections}


def cast_texts(
    df: DataFrame, projections: Sequence[Projection], strict: bool = False
) -> DataFrame:
    """Cast `text_fields` columns to their target types and add `cast_failures`; see `project`."""
    typed_columns, failure_count = {}, lit(0)
    for name, _, data_type in projections:
        text = col(f"`{name}`")
        if data_type == "variant":
            typed_columns[name] = parse_json(text)
        elif data_type != "string":
            cast_failed = casts.is_uncastable(text, data_type)
            typed_columns[name] = casts.CASTS_BY_TYPE[data_type](text)
            failure_count += cast_failed.cast("int")
            if strict:
                error = raise_error(concat(lit(f"{name} is no {data_type}: "), text))
                typed_columns[name] = when(cast_failed, error).otherwise(
                    typed_columns[name]
                )
    return df.withColumns({**typed_columns, "cast_failures": failure_count})


def project(
    records: DataFrame,
    tree_column: str,
    projections: Sequence[Projection],
    strict: bool = False,
) -> DataFrame:
    """Replace the trees stored in `tree_column` with the projected columns and `cast_failures`.

    Missing paths produce null. Values that cannot be cast also produce null and are counted in
    `cast_failures`. If `strict` is set, an invalid cast fails the job instead.
    """
    extracted_df = read_trees(records, tree_column, **text_fields(projections)).drop(
        *stored_columns(tree_column)
    )
    return cast_texts(extracted_df, projections, strict)
