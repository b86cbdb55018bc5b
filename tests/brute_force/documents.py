"""Shared helpers for parsing XML, loading files and casting values."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import cache
from xml.parsers import expat

import pyarrow.parquet as pq

WHITESPACE = " \t\r\n"
ROOTS = {"meter": "Channels", "catalog": "catalog", "portfolio": "portfolio"}
RECORDS = {"Channels": "Channel", "catalog": "book", "portfolio": "stock"}


@dataclass(eq=False)
class Node:
    name: str = ""
    attributes: dict = field(default_factory=dict)
    parent: Node | None = None
    number: int = 0
    children: list = field(default_factory=list)
    data: str = ""
    closed: bool = False

    @property
    def text(self):
        return self.data.strip(WHITESPACE) or None

    @property
    def ancestors(self):
        return [self.parent, *self.parent.ancestors] if self.parent else []

    @property
    def path(self):
        return ".".join(node.name for node in reversed([self, *self.ancestors]))

    def get(self, attribute):
        return self.attributes.get(attribute)

    def all(self, name):
        return [child for child in self.children if child.name == name]

    def one(self, name, position=0):
        """Return the matching child at `position`, or an empty Node if it is missing."""
        return next(iter(self.all(name)[position:]), Node())

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk()

    def tree(self):
        if not self.attributes and not self.children:
            return self.text
        members = {f"@{name}": value for name, value in self.attributes.items()}
        for name in {child.name for child in self.children}:
            subtrees = [child.tree() for child in self.all(name)]
            members[name] = subtrees if len(subtrees) > 1 else subtrees[0]
        return members | ({"#text": self.text} if self.text else {})

    def occurrences(self):
        """Yield `(path, value)` for every element and attribute in this subtree."""
        for node in self.walk():
            yield node.path, node.text
            for name, value in node.attributes.items():
                yield f"{node.path}.@{name}", value


def parse(text):
    """Parse XML into `(root, well_formed)`, returning a partial tree if parsing fails."""
    nodes, open_nodes = [], []

    def start_element(name, attributes):
        node = Node(
            name, attributes, open_nodes[-1] if open_nodes else None, len(nodes)
        )
        if node.parent:
            node.parent.children.append(node)
        nodes.append(node)
        open_nodes.append(node)

    def end_element(_name):
        open_nodes.pop().closed = True

    def append_text(chunk):
        open_nodes[-1].data += chunk

    def reject_entity(*_declaration):
        raise expat.ExpatError

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    parser.CharacterDataHandler, parser.EntityDeclHandler = append_text, reject_entity
    try:
        parser.Parse(text or "", True)
    except expat.ExpatError:
        return (nodes[0] if nodes else Node()), False
    return nodes[0], True


def decode(content):
    encoding_match = re.match(rb"<\?xml [^>]*encoding=[\"']([^\"']+)", content)
    encoding = encoding_match[1].decode() if encoding_match else "utf-8-sig"
    try:
        return content.decode(
            "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else encoding
        )
    except (UnicodeDecodeError, LookupError):
        return None


class File:
    def __init__(self, row, expected_root):
        self.id = row.get("file_id")
        self.sender = row.get("sender_id")
        self.path = row["file_path"]
        self.arrived = row["arrived_at"]
        self.content = row.get("content")
        self.text = row["xml_text"] if "xml_text" in row else decode(self.content)
        self.root, self.well_formed = parse(self.text)
        self.good = self.well_formed and expected_root in (None, self.root.name)
        self.records = self.root.all(RECORDS.get(self.root.name)) if self.good else []


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def all_files(data_dir, feed):
    """Return a feed's deduplicated files in arrival order."""
    rows_by_key = {
        row.get("file_id", row["file_path"]): row
        for row in table(data_dir, f"{feed}_files")
    }
    sorted_keys = sorted(
        rows_by_key, key=lambda key: (rows_by_key[key]["arrived_at"], key)
    )
    return [File(rows_by_key[key], ROOTS.get(feed)) for key in sorted_keys]


def valid_files(data_dir, feed):
    return [file for file in all_files(data_dir, feed) if file.good]


def records(data_dir, feed):
    """Return `(file, position, record)` tuples from valid files in arrival order."""
    files = valid_files(data_dir, feed)
    return [
        (file, pos, record) for file in files for pos, record in enumerate(file.records)
    ]


def as_json(tree):
    if tree is None:
        return None
    return json.dumps(tree, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def number(text):
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if (
        text is not None
        and re.fullmatch(pattern, text.strip(WHITESPACE))
        and math.isfinite(float(text))
    ):
        return float(text)
    return None


def _try_parse(text, pattern, convert):
    try:
        return convert(text) if re.fullmatch(pattern, text or "", re.ASCII) else None
    except ValueError:
        return None


def day(text):
    return _try_parse(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def time(text):
    pattern = r"\d{4}-\d\d-\d\dT(?!24)\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)"
    return _try_parse(text, pattern, datetime.fromisoformat)


def wall(text):
    return time(text) and time(text).replace(tzinfo=None)


def parse_utc(text):
    return time(text) and time(text).astimezone(timezone.utc).replace(tzinfo=None)


def lower(text):
    return text and re.sub("[A-Z]", lambda match: match[0].lower(), text)


def upper(text):
    return text and re.sub("[a-z]", lambda match: match[0].upper(), text)


def collapse_whitespace(text):
    return text and re.sub(f"[{WHITESPACE}]+", " ", text)


def total(values):
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)
