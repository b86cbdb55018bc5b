"""Reference implementations of the cross-feed and shared staging folder jobs."""

from collections import defaultdict
from datetime import datetime
from functools import cache

from tests.brute_force import meter, portfolio
from tests.brute_force.documents import (
    WHITESPACE,
    RECORDS,
    ROOTS,
    all_files,
    as_json,
    valid_files,
    group_by,
    truncate_to_hour,
    records,
)

SPLIT_TIME = datetime(2024, 11, 4)
RUN_TIMES = datetime(2024, 11, 4, 6, 5, 9), datetime(2025, 1, 2, 18)


def verdicts(data_dir):
    for feed in ROOTS:
        for file in all_files(data_dir, feed):
            if file.good:
                outcome = (
                    "ok" if file.records else "no_records",
                    file.root.name,
                    len(file.records),
                )
            elif file.well_formed:
                outcome = "wrong_root", file.root.name, None
            elif file.text is None:
                outcome = "missing", None, None
            else:
                outcome = (
                    "malformed" if file.text.strip(WHITESPACE) else "blank",
                    None,
                    None,
                )
            yield feed, file.id, *outcome


def cast_rejects(data_dir):
    for file, pos, channel in records(data_dir, "meter"):
        for error in meter.iter_cast_errors(channel):
            yield "meter", file.id, pos, *error
    for file, pos, stock in records(data_dir, "portfolio"):
        if portfolio.has_bad_price(stock):
            yield "portfolio", file.id, pos, None, None, "price", stock.one(
                "price"
            ).text, "double"


def damaged_file_salvage(data_dir):
    for feed, root in ROOTS.items():
        for file in all_files(data_dir, feed):
            if not file.well_formed and file.root.name == root:
                for pos, record in enumerate(file.root.all(RECORDS[root])):
                    if record.closed:
                        yield feed, file.id, pos, as_json(record.tree())


@cache
def values_by_path(data_dir):
    """Group `(file, value)` pairs by feed and path, skipping null values."""
    grouped_values = defaultdict(list)
    for feed in ROOTS:
        for file in valid_files(data_dir, feed):
            for path, value in file.root.occurrences():
                if value is not None:
                    grouped_values[feed, path].append((file, value))
    return dict(grouped_values)


def schema_drift(data_dir):
    for feed in ROOTS:
        files_by_sender = group_by(
            valid_files(data_dir, feed), lambda file: file.sender
        )
        files_by_sender.pop(None, None)
        for sender, files in files_by_sender.items():
            if not files[0].arrived < SPLIT_TIME <= files[-1].arrived:
                continue
            arrivals_by_path = defaultdict(list)
            for file in files:
                for path in {path for path, _ in file.root.occurrences()}:
                    arrivals_by_path[path].append(file.arrived)
            for path, times in arrivals_by_path.items():
                change_types = {
                    "removed" if time < SPLIT_TIME else "added" for time in times
                }
                if len(change_types) == 1:
                    yield feed, sender, path, change_types.pop(), len(times), min(
                        times
                    ), max(times)


def feed_health(data_dir):
    for feed in ROOTS:
        for hour, files in group_by(
            all_files(data_dir, feed), lambda f: truncate_to_hour(f.arrived)
        ).items():
            invalid_count = sum(not file.good for file in files)
            record_count = sum(len(f.records) for f in files)
            total_bytes = sum(len((file.text or "").encode()) for file in files)
            yield feed, hour, len(files), invalid_count, record_count, total_bytes


def routes(data_dir):
    feed_by_root = {root: feed for feed, root in ROOTS.items()}
    for file in all_files(data_dir, "stage"):
        route = feed_by_root.get(file.root.name, "other") if file.good else "quarantine"
        in_wrong_folder = route in ROOTS and not file.path.startswith(route + "/")
        yield file.path, route, len(file.records), in_wrong_folder


def ledger(data_dir, cutoffs):
    first_file_by_content = {
        file.content: file for file in reversed(all_files(data_dir, "stage"))
    }
    for file in all_files(data_dir, "stage"):
        run_no = 1 + sum(file.arrived >= cutoff for cutoff in cutoffs)
        if not file.good:
            yield file.path, run_no, "rejected", None, 0
        elif first_file_by_content[file.content] is not file:
            yield file.path, run_no, "duplicate", first_file_by_content[
                file.content
            ].path, 0
        else:
            yield file.path, run_no, "loaded", None, len(file.root.children)


def shared_files_with_root(data_dir, root):
    """Return the valid files in the shared staging folder with the given root element."""
    return [file for file in valid_files(data_dir, "stage") if file.root.name == root]


def stored_run_inventory(data_dir):
    def get_loadable_stocks(file):
        return [] if any(map(portfolio.has_bad_price, file.records)) else file.records

    load_specs = [
        ("books", "catalog", ["raw", "flat"], lambda file: file.records),
        ("stocks", "portfolio", ["raw", "flat"], get_loadable_stocks),
        ("meter_in", "meter", ["stage"], meter.staged),
    ]
    for base_name, feed, layers, get_rows in load_specs:
        for is_latest, run_time in zip((False, True), RUN_TIMES):
            files = valid_files(data_dir, feed)
            if is_latest or base_name != "books":
                files = [
                    file for file in files if (file.arrived >= SPLIT_TIME) == is_latest
                ]
            for layer in layers:
                table_name = (
                    f"{base_name}_{run_time:%m%d%Y_%H_%M_%S}_{layer}".removesuffix(
                        "_raw"
                    )
                )
                yield table_name, base_name, run_time, layer, is_latest, sum(
                    len(get_rows(file)) for file in files
                )
