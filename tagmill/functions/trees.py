"""Path access to trees stored as variants, the format raw tables use for full records.

An element with no attributes or children is represented by its text. Otherwise it is an object
with `@name` for each attribute, `#text` for its text and a member for each child name, which is
an array if the name repeats. A path that does not resolve returns null rather than raising.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    nullif,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from tagmill.functions.arrays import bind_once

# Only objects can be cast to a struct. Using a field name that never occurs avoids copying data.
_OBJECT_PROBE_TYPE = "struct<`#`: string>"


def _build_json_path(keys: tuple[str | int, ...]) -> str:
    return "$" + "".join(
        f"[{key}]" if isinstance(key, int) else f"['{key}']" for key in keys
    )


def at(tree: Column, *keys: str | int, as_type: str = "variant") -> Column:
    """Return the value at the case-sensitive path `keys`. Integer keys index into arrays."""
    return try_variant_get(tree, _build_json_path(keys), as_type)


def from_json(json_text: Column) -> Column:
    """Parse JSON into a tree, or return null if the text is not exactly one JSON value."""
    # Spark ignores anything after the first value, so wrap the text in an array to parse all of it.
    # A random sentinel, which the input cannot predict, is at index 1 only after exactly one value.
    sentinel = uuid.uuid4().hex
    values = try_parse_json(concat(lit("["), json_text, lit(f',"{sentinel}"]')))
    return bind_once(
        values,
        lambda parsed: when(at(parsed, 1, as_type="string") == sentinel, at(parsed, 0)),
    )


def to_json(tree: Column) -> Column:
    """Serialize a tree as compact JSON with sorted keys, or null for a missing or empty element."""
    return nullif(F.to_json(tree), lit("null"))


def child(tree: Column, name: str, position: int = 0) -> Column:
    """Return the subtree at `position` among the children named `name`, repeated or not."""
    item = at(tree, name, position)
    return item if position else coalesce(item, at(tree, name))


def attribute(tree: Column, name: str) -> Column:
    """Return the value of the attribute `name`."""
    return at(tree, f"@{name}", as_type="string")


def is_object(tree: Column) -> Column:
    """Check whether the element has attributes or children."""
    return at(tree, as_type=_OBJECT_PROBE_TYPE).isNotNull()


def text(tree: Column) -> Column:
    """Return an element's direct text, whether or not it has attributes or children."""
    object_text = at(tree, "#text", as_type="string")
    return when(is_object(tree), object_text).otherwise(at(tree, as_type="string"))


def items(tree: Column, *keys: str | int, as_type: str = "variant") -> Column:
    """Return the value at `keys` as a non-null array, wrapping a single child if needed."""
    singleton = when(
        at(tree, *keys).isNotNull(), array(at(tree, *keys, as_type=as_type))
    )
    return coalesce(at(tree, *keys, as_type=f"array<{as_type}>"), singleton, array())


def item_count(tree: Column, *keys: str) -> Column:
    """Count the elements at `keys`."""
    return size(items(tree, *keys, as_type=_OBJECT_PROBE_TYPE)).cast("long")


def kind(tree: Column) -> Column:
    """Classify a tree as `object`, `array` or `scalar`, or null for a missing or empty element."""
    return (
        when(is_object(tree), "object")
        .when(at(tree, as_type=f"array<{_OBJECT_PROBE_TYPE}>").isNotNull(), "array")
        .when(at(tree, as_type="string").isNotNull(), "scalar")
    )
