"""Reference implementations of the catalog jobs."""

from collections import Counter, defaultdict
from datetime import datetime

from tests.brute_force.documents import (
    all_files,
    as_json,
    day,
    valid_files,
    group_by,
    lower,
    number,
    records,
    collapse_whitespace,
)

SPLIT_TIME = datetime(2024, 11, 4)


def child_texts(book, *names):
    return tuple(book.one(name).text for name in names)


def child_texts_or_arrays(book, *names):
    """Return each named child's text, or a JSON array of texts if the child is repeated."""
    return tuple(
        (
            as_json([child.text for child in book.all(name)])
            if len(book.all(name)) > 1
            else book.one(name).text
        )
        for name in names
    )


def versions_by_book_id(data_dir):
    books_with_id = [
        (file, book) for file, _, book in records(data_dir, "catalog") if book.get("id")
    ]
    return group_by(books_with_id, lambda pair: pair[1].get("id"))


def current(data_dir):
    return {
        book_id: versions[-1][1]
        for book_id, versions in versions_by_book_id(data_dir).items()
    }


def tracked_values(book):
    return (
        *child_texts(book, "author", "title", "genre"),
        number(book.one("price").text),
    )


def catalog_load(data_dir):
    for _, _, book in records(data_dir, "catalog"):
        yield book.get("id"), *child_texts_or_arrays(book, "author", "title", "genre")


def run_stamped_loads(data_dir):
    for file in valid_files(data_dir, "catalog"):
        table_name = (
            "books_11042024_06_05_09"
            if file.arrived < SPLIT_TIME
            else "books_11252024_18_00_00"
        )
        if file.records:
            yield table_name, file.id, len(file.records)
            yield table_name + "_flat", file.id, len(file.records)


def strict_batch_load(data_dir):
    batches = group_by(
        all_files(data_dir, "catalog"), lambda f: (f.sender, f.arrived.date())
    )
    for key, files in batches.items():
        invalid_count = sum(not file.good for file in files)
        yield *key, len(files), invalid_count, not invalid_count, (
            0 if invalid_count else sum(len(f.records) for f in files)
        )


def catalog_typed_projection(data_dir):
    for file, pos, book in records(data_dir, "catalog"):
        price, publish_date = child_texts(book, "price", "publish_date")
        cast_failures = [
            price and number(price) is None,
            publish_date and day(publish_date) is None,
        ]
        yield (
            file.id,
            pos,
            book.get("id"),
            *child_texts(book, "title", "shelf_code", "author"),
            book.one("author", 1).text,
            number(price),
            book.one("price").get("currency"),
            day(publish_date),
            book.one("tags").one("tag").text,
            book.one("edition").text,
            cast_failures.count(True),
        )


def catalog_preview(data_dir):
    rows = [
        (file.id, pos, book.get("id"), *child_texts(book, "title", "genre"))
        for file, pos, book in records(data_dir, "catalog")
    ]
    return sorted(rows, key=lambda row: (row[2] is None, row[2] or "", row[0], row[1]))[
        :12
    ]


def catalog_upsert(data_dir):
    for book_id, versions in versions_by_book_id(data_dir).items():
        file, book = versions[-1]
        yield book_id, *tracked_values(book), file.id, versions[0][0].arrived


def catalog_history(data_dir):
    for book_id, snapshots in versions_by_book_id(data_dir).items():
        versions = []
        for file, book in snapshots:
            if not versions or versions[-1][0] != tracked_values(book):
                versions.append((tracked_values(book), file.arrived))
        end_times = [valid_from for _, valid_from in versions[1:]] + [None]
        for version_no, ((values, valid_from), valid_to) in enumerate(
            zip(versions, end_times), 1
        ):
            yield book_id, version_no, *values, valid_from, valid_to


def catalog_run_diff(data_dir):
    fields = ("author", "title", "genre", "price", "publish_date", "description")
    for book_id, versions in versions_by_book_id(data_dir).items():
        latest_by_run = {
            file.arrived < SPLIT_TIME: (file.id, book) for file, book in versions
        }
        (old_id, old), (new_id, new) = (
            latest_by_run.get(is_old, (None, None)) for is_old in (True, False)
        )
        if not old or not new:
            yield book_id, "only_old" if old else "only_new", None, old_id, new_id
        elif changed := [
            name for name in fields if child_texts(old, name) != child_texts(new, name)
        ]:
            yield book_id, "changed", ",".join(changed), old_id, new_id


def catalog_genre_rollup(data_dir):
    groups = defaultdict(list)
    for book in current(data_dir).values():
        genre = lower(book.one("genre").text)
        publish_date = day(book.one("publish_date").text)
        for key in [
            (0, genre, publish_date and publish_date.year),
            (1, genre, None),
            (2, None, None),
        ]:
            groups[key].append(number(book.one("price").text))
    for key, all_prices in groups.items():
        prices = [price for price in all_prices if price is not None]
        price_stats = (
            (min(prices), sum(prices) / len(prices), max(prices))
            if prices
            else (None,) * 3
        )
        yield *key, len(all_prices), len(prices), *price_stats


def catalog_top_authors(data_dir):
    books_by_genre = group_by(
        current(data_dir).values(), lambda book: lower(book.one("genre").text)
    )
    books_by_genre.pop(None, None)
    for genre, books in books_by_genre.items():
        author_sets = [
            {author.text for author in book.all("author")} - {None} for book in books
        ]
        counts = Counter(author for authors in author_sets for author in authors)
        for rank, author in enumerate(
            sorted(counts, key=lambda a: (-counts[a], a))[:5], 1
        ):
            coauthored_count = sum(
                author in authors and len(authors) > 1 for authors in author_sets
            )
            yield genre, rank, author, counts[author], coauthored_count


def catalog_series_chains(data_dir):
    books = current(data_dir)
    titles = {
        book_id: collapse_whitespace(book.one("title").text)
        for book_id, book in books.items()
    }
    ids_by_author_title = group_by(
        books, lambda book_id: (books[book_id].one("author").text, titles[book_id])
    )
    predecessors = {}
    for book_id, book in books.items():
        author = book.one("author").text
        description = collapse_whitespace(book.one("description").text) or ""
        if author and description.endswith(".") and "Sequel to " in description:
            title = description[:-1].rpartition("Sequel to ")[2]
            if candidate_ids := set(ids_by_author_title.get((author, title), [])) - {
                book_id
            }:
                predecessors[book_id] = min(candidate_ids)
    for book_id in {*predecessors, *predecessors.values()}:
        current_id, visited = book_id, set()
        while current_id in predecessors and current_id not in visited:
            visited.add(current_id)
            current_id = predecessors[current_id]
        root_and_depth = (
            (None, None) if current_id in visited else (current_id, len(visited))
        )
        yield book_id, predecessors.get(book_id), *root_and_depth


def catalog_same_book_groups(data_dir):
    components = {book_id: {book_id} for book_id in versions_by_book_id(data_dir)}
    first_id_by_key = {}
    for book_id, versions in versions_by_book_id(data_dir).items():
        for _, book in versions:
            match_key = tuple(
                lower(collapse_whitespace(text))
                for text in child_texts(book, "author", "title")
            )
            if None not in match_key:
                merged = (
                    components[book_id]
                    | components[first_id_by_key.setdefault(match_key, book_id)]
                )
                components.update(dict.fromkeys(merged, merged))
    return [
        (book_id, min(component), len(component))
        for book_id, component in components.items()
    ]
