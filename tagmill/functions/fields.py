"""Declares which parts of an XML element to extract, like the read schema of a table scan.

The parser returns only the requested fields, and every leaf stays a string: casts, filters and all
other logic are Spark expressions over the result.

    each_child("book", struct_of(book_id=attribute("id"), title=first("title", TEXT)))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from operator import attrgetter, methodcaller
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import Column
from pyspark.sql.functions import struct, transform
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tagmill.functions import dom, trees
from tagmill.functions.arrays import bind_once


class Field(NamedTuple):
    """A value to extract from an element. Parsing skips character data unless a field needs it.

    `from_tree`, if set, builds a Spark expression that extracts the same value from a stored tree.
    """

    data_type: DataType
    read: Callable[[Element], Any]
    needs_text: bool = False
    from_tree: Callable[[Column], Column] | None = None


NAME = Field(StringType(), attrgetter("tag"))
TEXT = Field(StringType(), dom.own_text, needs_text=True, from_tree=trees.text)
TREE = Field(StringType(), dom.tree_json, needs_text=True, from_tree=trees.to_json)
ATTRIBUTES = Field(MapType(StringType(), StringType()), methodcaller("items"))
ATTRIBUTE_VALUES = Field(
    ArrayType(StringType()), lambda element: [*element.attrib.values()]
)


def attribute(name: str) -> Field:
    """Extract an attribute's untrimmed value, or null if it is missing."""
    from_tree = partial(trees.attribute, name=name)
    return Field(StringType(), methodcaller("get", name), from_tree=from_tree)


def _get_child_tree(tree: Column, name: str, position: int = 0) -> Column:
    """Return a child's subtree.

    `tree` is referenced once, outside the lambda, to keep query planning fast for deep paths.
    """
    return bind_once(tree, partial(trees.child, name=name, position=position))


def first(name: str, field: Field) -> Field:
    """Extract `field` from the first child named `name`, or null if there is none."""
    read_child = field.read

    def read(element: Element) -> Any:
        for child in element:
            if child.tag == name:
                return read_child(child)
        return None

    return field._replace(
        read=read, from_tree=lambda tree: field.from_tree(_get_child_tree(tree, name))
    )


def at_path(names: Sequence[str], field: Field) -> Field:
    """Extract `field` at the path `names`, following the first matching child at each level."""
    for name in reversed(names):
        field = first(name, field)
    return field


def nth_child(name: str, position: int, field: Field) -> Field:
    """Extract `field` from the child at `position` among those named `name`, or null if missing."""
    read_all = each_child(name, field).read
    return field._replace(
        read=lambda element: next(iter(read_all(element)[position:]), None),
        from_tree=lambda tree: field.from_tree(_get_child_tree(tree, name, position)),
    )


def only_child(name: str, field: Field) -> Field:
    """Extract `field` from the child named `name`, or null unless exactly one child matches."""
    read_all = each_child(name, field).read

    def read(element: Element) -> Any:
        matches = read_all(element)
        return matches[0] if len(matches) == 1 else None

    return field._replace(
        read=read, from_tree=lambda tree: field.from_tree(trees.at(tree, name))
    )


def each_child(name: str | None, field: Field, under: str | None = None) -> Field:
    """Extract `field` from each child named `name` (all children if None) as a non-null array.

    If `under` is set, read the children of the first child with that name instead.
    """
    read_child = field.read

    def read(element: Element) -> list:
        return [
            read_child(child) for child in element if name is None or child.tag == name
        ]

    def from_tree(tree: Column) -> Column:
        parent = tree if under is None else _get_child_tree(tree, under)
        children = bind_once(parent, lambda bound: trees.items(bound, name))
        return transform(children, lambda child: field.from_tree(child))

    array_field = Field(
        ArrayType(field.data_type), read, field.needs_text, name and from_tree
    )
    if under is None:
        return array_field
    read_nested = first(under, array_field).read
    return array_field._replace(read=lambda element: read_nested(element) or [])


def flatten_arrays(nested_field: Field) -> Field:
    """Flatten an array of arrays. One array is cheaper to pass to Spark than many short ones."""
    read_arrays = nested_field.read
    return Field(
        nested_field.data_type.elementType,
        lambda element: list(chain.from_iterable(read_arrays(element))),
        nested_field.needs_text,
    )


def distinct(array_field: Field) -> Field:
    """Deduplicate an array of strings, preserving order."""
    read_array = array_field.read
    return array_field._replace(
        read=lambda element: list(dict.fromkeys(read_array(element)))
    )


def count(name: str) -> Field:
    """Count the children named `name`."""
    return Field(
        LongType(),
        lambda element: sum([child.tag == name for child in element]),
        from_tree=lambda tree: trees.item_count(tree, name),
    )


def struct_of(**fields: Field) -> Field:
    """Combine several fields of the same element into a struct."""
    readers = [field.read for field in fields.values()]
    return Field(
        StructType(
            [StructField(name, field.data_type) for name, field in fields.items()]
        ),
        lambda element: tuple([read(element) for read in readers]),
        any(field.needs_text for field in fields.values()),
        lambda tree: struct(
            [field.from_tree(tree).alias(n) for n, field in fields.items()]
        ),
    )
