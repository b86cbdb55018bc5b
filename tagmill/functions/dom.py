"""Parses a single XML document inside a Spark task.

Spark's `from_xml` accepts text after the root, merges names that differ in case, drops names
missing from its schema, and rewrites `007` as `7` when it has no schema. Expat has none of these
problems and, connected directly to the C tree builder, runs no Python code per element.
"""

from __future__ import annotations

import codecs
import sys
from itertools import chain
from json import JSONDecoder
from json.encoder import encode_basestring as quoted
from json.scanner import py_make_scanner
from operator import attrgetter, itemgetter
from typing import NamedTuple
from xml.etree.ElementTree import Element, SubElement, TreeBuilder
from xml.parsers import expat

WHITE_SPACE = " \t\r\n"

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_TRUNCATION_ERRORS = (
    expat.errors.XML_ERROR_NO_ELEMENTS,
    expat.errors.XML_ERROR_UNCLOSED_TOKEN,
    expat.errors.XML_ERROR_PARTIAL_CHAR,
    expat.errors.XML_ERROR_UNCLOSED_CDATA_SECTION,
)
_TEXT = attrgetter("text")
_ATTRIBUTES = attrgetter("attrib")


class ParseFailure(NamedTuple):
    """A parse error's message and byte offset. For truncated input, the offset is its length."""

    message: str
    offset: int


def _reject_entity(name: str, *_declaration: object) -> None:
    raise ValueError(f"declares the entity {name}")


def _detect_bom_encoding(data: bytes) -> str | None:
    return next(
        (name for bom, name in _BYTE_ORDER_MARKS.items() if data.startswith(bom)), None
    )


def parse(
    data: bytes, encoding: str | None = None, keep_text: bool = True
) -> tuple[Element | None, ParseFailure | None]:
    """Parse XML and return the root element and the first error, if any.

    Entities are never expanded or fetched. If `encoding` is omitted, it is taken from the byte
    order mark, then the XML declaration, and defaults to UTF-8. On error, the root contains only
    the children that were closed before the error.
    """
    builder = TreeBuilder()
    wrapper = builder.start("", {})
    parser = expat.ParserCreate(encoding or _detect_bom_encoding(data))
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.EntityDeclHandler = _reject_entity
    if keep_text:
        parser.buffer_text = True
        parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(data, True)
        return wrapper[0], None
    except (expat.ExpatError, LookupError, ValueError) as error:
        is_truncated = str(error).startswith(_TRUNCATION_ERRORS)
        failure = ParseFailure(
            str(error), len(data) if is_truncated else parser.ErrorByteIndex
        )
    if len(wrapper) == 0:
        return None, failure
    # Insert a sentinel element where parsing stopped. If the root is still open, drop its last
    # child, which is now either the sentinel or the unclosed element that contains it.
    if builder.start("", {}) is not wrapper[-1]:
        del wrapper[0][-1]
    return wrapper[0], failure


def own_text(element: Element) -> str | None:
    """Return the element's direct text, concatenated and trimmed, or None if it is empty."""
    text = element.text or ""
    if len(element):
        text += "".join([child.tail or "" for child in element])
    return text.strip(WHITE_SPACE) or None


def children_by_name(element: Element) -> dict[str, list[Element]]:
    """Group the element's children by tag name, in order of first appearance."""
    groups: dict[str, list[Element]] = {}
    for child in element:
        groups.setdefault(child.tag, []).append(child)
    return groups


def _uniform_siblings_to_json(siblings: list[Element]) -> str | None:
    """Serialize attribute-only siblings with the same attribute names as comma-separated JSON.

    Return None for any other input. This fast path covers most long lists and fills in a single
    template, running no Python code per element.
    """
    names = sorted(siblings[0].keys())
    if not names or any(map(len, siblings)) or any(map(_TEXT, siblings)):
        return None
    attributes = list(map(_ATTRIBUTES, siblings))
    if sum(map(len, attributes)) != len(names) * len(siblings):
        return None
    rows = map(itemgetter(*names), attributes)
    try:
        values = tuple(
            map(quoted, chain.from_iterable(rows) if len(names) > 1 else rows)
        )
    except KeyError:
        return None
    template = (
        '{"@' + '":%s,"@'.join([name.replace("%", "%%") for name in names]) + '":%s}'
    )
    return ",".join([template] * len(siblings)) % values


def _node_to_json(node: Element, members: list[tuple[str, str]]) -> str | None:
    """Serialize an element to JSON, given its already serialized children in `members`."""
    text = own_text(node)
    members += [("@" + name, quoted(value)) for name, value in node.items()]
    if not members:
        return text and quoted(text)
    if text:
        members.append(("#text", quoted(text)))
    members.sort()
    return "{" + ",".join([f'"{key}":{value}' for key, value in members]) + "}"


def tree_json(element: Element) -> str | None:
    """Serialize an element as compact JSON with sorted keys, or return None if it is empty.

    Traversal is iterative and bottom-up, so deep nesting cannot overflow the stack.
    """
    json_by_node: dict[Element, str | None] = {}

    def serialize(node: Element) -> str | None:
        return json_by_node.pop(node) if len(node) else _node_to_json(node, [])

    for parent in reversed(list(filter(len, element.iter()))):
        members = []
        for name, children in children_by_name(parent).items():
            if len(children) == 1:
                members.append((name, serialize(children[0]) or "null"))
                continue
            items = _uniform_siblings_to_json(children) or ",".join(
                [serialize(child) or "null" for child in children]
            )
            members.append((name, f"[{items}]"))
        json_by_node[parent] = _node_to_json(parent, members)
    return serialize(element)


def _load_json(text: str) -> object:
    """Parse JSON like `json.loads`, but with no depth limit and with numbers kept as strings."""
    decoder = JSONDecoder(parse_int=str, parse_float=str)
    # Unlike the C scanner, the pure-Python scanner recurses without using the native stack.
    decoder.scan_once = py_make_scanner(decoder)
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(2**31 - 1)
    try:
        return decoder.decode(text)
    finally:
        sys.setrecursionlimit(original_limit)


def element_from_json(text: str | None) -> Element | None:
    """Deserialize a JSON tree into an unnamed element. Return None for missing or invalid JSON."""
    if text is None:
        return None
    root = Element("")
    try:
        stack = [(root, _load_json(text))]
    except ValueError:
        return None
    while stack:
        node, tree = stack.pop()
        for key, value in (tree if isinstance(tree, dict) else {"#text": tree}).items():
            if not key.startswith(("#", "@")):
                items = value if isinstance(value, list) else [value]
                stack.extend((SubElement(node, key), item) for item in items)
            elif isinstance(value, str) and key == "#text":
                node.text = value
            elif isinstance(value, str):
                node.set(key[1:], value)
    return root
