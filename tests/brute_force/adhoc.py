"""Reference implementations of the jobs that process XML with an arbitrary schema."""

import re
from collections import Counter, defaultdict

from tests.brute_force.documents import (
    Node,
    all_files,
    as_json,
    day,
    valid_files,
    group_by,
    number,
    time,
    wall,
)

RENAMES = {
    "export.body.book.@id": "BOOK_ID",
    "quotes.@exchange": "EXCHANGE_NAME",
    "catalog.book": "CATALOG_BOOK",
}


def iter_leaf_entries(node):
    """Yield `(path, element index, value)` for each string, null and array in the node's tree."""
    tree = node.tree()
    if not isinstance(tree, dict):
        yield node.path, node.number, tree
        return
    for key, member in tree.items():
        if key[0] in "@#":
            yield f"{node.path}.{key}", node.number, member
        elif isinstance(member, list):
            yield f"{node.path}.{key}", node.one(key).number, member
        else:
            yield from iter_leaf_entries(node.one(key))


def flatten_tree(root):
    """Map each path to `(value, collided)`, keeping the last value in document order."""
    entries_by_path = group_by(
        sorted(iter_leaf_entries(root), key=lambda entry: entry[1]),
        lambda entry: entry[0],
    )
    return {
        path: (entries[-1][2], len(entries) > 1)
        for path, entries in entries_by_path.items()
    }


def paths_of(file):
    return frozenset(path for path, _ in file.root.occurrences())


def xml_to_json(data_dir):
    for file in all_files(data_dir, "adhoc"):
        yield file.id, *(
            (file.root.name, as_json(file.root.tree())) if file.good else (None, None)
        )


def dotted_path_flatten(data_dir):
    for file in valid_files(data_dir, "adhoc"):
        for path, (value, collided) in flatten_tree(file.root).items():
            is_list = isinstance(value, list)
            yield file.id, path, as_json(value) if is_list else value, is_list, collided


def lists_to_rows(data_dir):
    for file in valid_files(data_dir, "adhoc"):
        values = {path: value for path, (value, _) in flatten_tree(file.root).items()}
        lengths = {
            len(value) for value in values.values() if isinstance(value, list)
        } or {1}
        for pos in range(lengths.pop() if len(lengths) == 1 else 0):
            row = {p: v[pos] if isinstance(v, list) else v for p, v in values.items()}
            yield file.id, pos, as_json(row)


def xml_node_table(data_dir):
    for file in valid_files(data_dir, "adhoc"):
        for node in file.root.walk():
            location = (
                file.id,
                node.number,
                node.parent and node.parent.number,
                len(node.ancestors),
            )
            content = node.name, node.text, as_json(node.attributes or None)
            yield *location, *content, len(list(node.walk())) - 1


def records_at_any_depth(data_dir):
    for file in valid_files(data_dir, "adhoc"):
        for book_no, book in enumerate(n for n in file.root.walk() if n.name == "book"):
            label = next(
                (n.get("label") for n in book.ancestors if n.name == "shelf"), None
            )
            values = (
                book.get("id"),
                book.one("title").text,
                number(book.one("price").text),
            )
            yield file.id, book_no, book.path, *values, label


def infer_value_type(values):
    type_checks = {
        "boolean": lambda value: value in ("true", "false"),
        "integer": lambda value: re.fullmatch("-?[0-9]{1,18}", value),
        "number": lambda value: number(value) is not None,
        "date": day,
        "time": time,
    }
    if not values:
        return "none"
    if any(re.match("0[0-9]", value) for value in values):
        return "string"
    return next(
        (name for name, check in type_checks.items() if all(map(check, values))),
        "string",
    )


def schema_discovery(data_dir):
    occurrences_by_path = defaultdict(list)
    max_repeats = defaultdict(lambda: 1)
    for file in valid_files(data_dir, "adhoc"):
        for path, value in file.root.occurrences():
            occurrences_by_path[path].append((file.id, value))
        for node in file.root.walk():
            for path, count in Counter(child.path for child in node.children).items():
                max_repeats[path] = max(max_repeats[path], count)
    for path, occurrences in occurrences_by_path.items():
        values = [value for _, value in occurrences if value is not None]
        file_ids = {file_id for file_id, _ in occurrences}
        yield path, len(file_ids), len(occurrences), len(values), max_repeats[
            path
        ], infer_value_type(values)


def document_layouts(data_dir):
    for layout, files in group_by(valid_files(data_dir, "adhoc"), paths_of).items():
        first_file = min(files, key=lambda file: file.id)
        senders = {file.sender for file in files} - {None}
        yield first_file.id, first_file.root.name, len(layout), len(files), len(senders)


def path_column_names(data_dir):
    counts = Counter()
    for file in valid_files(data_dir, "adhoc"):
        counts.update(
            {path for path, value in file.root.occurrences() if value is not None}
        )
    column_names = {
        path: re.sub("[^A-Za-z0-9]+", "_", path).upper() for path in counts
    } | RENAMES
    paths_by_name = group_by(sorted(counts), column_names.get)
    for base_name, paths in paths_by_name.items():
        for rank, path in enumerate(paths, 1):
            yield path, base_name if rank == 1 else f"{base_name}__{rank}", counts[path]


def mapped_feed_load(data_dir):
    for file in valid_files(data_dir, "adhoc"):
        header, rows, prices = file.root.one("header"), [], []
        created = header.one("created").text
        office = header.one("origin").one("office").one("code")
        for book_pos, book in enumerate(file.root.one("body").all("book")):
            items = list(enumerate(book.one("includes").all("book")))
            for item_pos, item in items or [(None, Node())]:
                prices += book.one("price").text, item.one("price").text
                rows.append(
                    (file.id, book_pos, item_pos, wall(created), office.text)
                    + (book.get("id"), book.one("title").text, number(prices[-2]))
                    + (item.get("id"), number(prices[-1]))
                )
        has_cast_error = (
            created
            and not time(created)
            or any(p and number(p) is None for p in prices)
        )
        if file.root.name == "export" and not has_cast_error:
            yield from rows
