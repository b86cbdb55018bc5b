"""Fields that flatten a document with an unknown schema into an array for processing in Spark.

Spark has no recursive types, so arbitrarily nested elements are traversed here.
"""

from __future__ import annotations

from collections import defaultdict
from xml.etree.ElementTree import Element

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tagmill.functions import trees
from tagmill.functions.dom import children_by_name, own_text, tree_json
from tagmill.functions.fields import Field, struct_of

_STRING = StringType()
_INT = IntegerType()


def _array_of(**types: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(*item) for item in types.items()]))


def elements(**fields: Field) -> Field:
    """List every element in document order, with its position in the tree and `fields`.

    `node_no` is the element's index in the array. `sibling_pos` and `sibling_count` are computed
    over siblings with the same name.
    """
    content = struct_of(**fields)
    read_content = content.read

    def read(root: Element) -> list[tuple]:
        nodes = list(root.iter())
        descendant_counts: dict[Element, int] = {}
        for node in reversed(nodes):
            descendant_counts[node] = sum(
                [descendant_counts[child] + 1 for child in node]
            )
        tree_positions = {root: (None, 0, 0, 1)}
        for node_no, node in enumerate(nodes):
            depth = tree_positions[node][1] + 1
            for siblings in children_by_name(node).values():
                for sibling_pos, child in enumerate(siblings):
                    tree_positions[child] = (node_no, depth, sibling_pos, len(siblings))
        return [
            (
                node_no,
                node.tag,
                *tree_positions[node],
                descendant_counts[node],
                *read_content(node),
            )
            for node_no, node in enumerate(nodes)
        ]

    data_type = _array_of(
        node_no=_INT,
        node_name=_STRING,
        parent_no=_INT,
        depth=_INT,
        sibling_pos=_INT,
        sibling_count=_INT,
        descendant_count=_INT,
        **{name: field.data_type for name, field in fields.items()},
    )
    return Field(data_type, read, content.needs_text)


def paths(with_values: bool) -> Field:
    """List each distinct dotted element or attribute path, optionally with its non-null values.

    `max_repeat` is the maximum number of occurrences under one parent. Each path is listed once
    per document to avoid repeating long names for every value.
    """

    def read(root: Element) -> list[tuple]:
        path_stats: dict[str, tuple] = {}

        def update_stats(
            path: str, occurrences: int, repeat: int, values: list[str]
        ) -> None:
            _, total, max_repeat, prev_values = path_stats.get(path, (path, 0, 0, []))
            path_stats[path] = (
                path,
                total + occurrences,
                max(max_repeat, repeat),
                prev_values + values,
            )

        stack = [(root.tag, [[root]])]
        while stack:
            path, sibling_groups = stack.pop()
            nodes = [node for siblings in sibling_groups for node in siblings]
            texts = list(filter(None, map(own_text, nodes))) if with_values else []
            update_stats(path, len(nodes), max(map(len, sibling_groups)), texts)
            attributes = defaultdict(list)
            children = defaultdict(list)
            for node in nodes:
                for name, value in node.items():
                    attributes[name].append(value)
            for node in filter(len, nodes):
                for name, siblings in children_by_name(node).items():
                    children[f"{path}.{name}"].append(siblings)
            for name, values in attributes.items():
                update_stats(
                    f"{path}.@{name}", len(values), 1, values if with_values else []
                )
            stack.extend(children.items())
        return list(path_stats.values())

    data_type = _array_of(
        path=_STRING, occurrences=_INT, max_repeat=_INT, values=ArrayType(_STRING)
    )
    return Field(data_type, read, with_values)


def _extract_leaves(root: Element) -> list[tuple]:
    leaves: list[tuple] = []
    stack = [(root.tag, [root])]
    while stack:
        path, siblings = stack.pop()
        if len(siblings) > 1:
            leaves.append(
                (path, None, [tree_json(item) or "null" for item in siblings])
            )
            continue
        node = siblings[0]
        text = own_text(node)
        if not len(node) and not node.keys():
            leaves.append((path, text, None))
        elif text:
            leaves.append((f"{path}.#text", text, None))
        leaves.extend((f"{path}.@{name}", value, None) for name, value in node.items())
        for name, children in reversed(children_by_name(node).items()):
            stack.append((f"{path}.{name}", children))
    return leaves


# A tree's text values, attributes and outermost arrays, in document order.
# Arrays store their elements as JSON in `items` and have a null `text`.
LEAVES = Field(
    _array_of(path=_STRING, text=_STRING, items=ArrayType(_STRING)),
    _extract_leaves,
    True,
)


def _infer_kind(siblings: list[Element]) -> str | None:
    if len(siblings) != 1:
        return "array" if siblings else None
    [node] = siblings
    return "object" if len(node) or node.keys() else own_text(node) and "scalar"


def member_kind(name: str) -> Field:
    """Classify the member `name` as `object`, `array` or `scalar`, or null if missing or empty."""
    return Field(
        _STRING,
        lambda element: _infer_kind(children_by_name(element).get(name, [])),
        needs_text=True,
        from_tree=lambda tree: trees.kind(trees.at(tree, name)),
    )


def member_json(name: str) -> Field:
    """Extract the member `name` as JSON, or null if it is missing or empty."""

    def read(element: Element) -> str | None:
        items = [tree_json(child) for child in element if child.tag == name] or [None]
        return (
            f"[{','.join(item or 'null' for item in items)}]"
            if len(items) > 1
            else items[0]
        )

    return Field(_STRING, read, True, lambda tree: trees.to_json(trees.at(tree, name)))


def members(attribute_name: str) -> Field:
    """List each member's `key` and `kind`, plus a scalar's text or an object's given attribute."""

    def read(element: Element) -> list[tuple]:
        scalars = {f"@{name}": value for name, value in element.items()}
        scalars["#text"] = own_text(element)
        rows = [
            (key, "scalar", text, None)
            for key, text in scalars.items()
            if text is not None
        ]
        for name, siblings in children_by_name(element).items():
            kind, node = _infer_kind(siblings), siblings[0]
            text = own_text(node) if kind == "scalar" else None
            rows.append(
                (
                    name,
                    kind,
                    text,
                    node.get(attribute_name) if kind == "object" else None,
                )
            )
        return rows

    return Field(
        _array_of(key=_STRING, kind=_STRING, text=_STRING, attribute=_STRING),
        read,
        True,
    )
