"""Reads arbitrarily large XML documents in parallel, in splits of bounded size.

A document is split at the first record start tag in each byte range. Each split is wrapped in the
root's tags, prefixed with the document's full prolog and parsed. If every split is well-formed, all
split boundaries are valid and the whole document is well-formed.

Otherwise a boundary may be misaligned, for example inside a comment or a record. Each split of such
a document is scanned to compute its end state for every possible start state, and chaining these
transitions gives the actual state at each boundary. A split that starts or ends inside a comment is
parsed accordingly, and splits are merged only when they divide a single child of the root. As a
result, no split is parsed more than twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lead,
    least,
    min_by,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from tagmill.functions.fields import Field
from tagmill.operators.lateral import unnest
from tagmill.session import setting
from tagmill.sinks.scratch import materialize, materialize_with_metric
from tagmill.sources.documents import error_reason, parse_files
from tagmill.sources.feeds import Feed
from tagmill.sources.folder import (
    ALL_FILES_PATTERN,
    list_files,
    resolve_filesystem,
    materialize_listing,
)
from tagmill.sources.markup import SECTION_DELIMITERS, MarkupFile, start_tag_pattern

SPLIT_BYTES = 2 << 20

# Spark flushes an Arrow batch at this size, so large splits reach the parser one at a time.
_BATCH_BYTES = "1m"
# Parser state is a section and a depth. Each split has an `entry` and an `exit` state, null at the
# start and end of the file. `flaw` is set if the document is known to be invalid before parsing.
_RECORD_BOUNDARY_STATE = "named_struct('section', '', 'depth', 1L)"
_SPLIT_COLUMNS = ["file_path", "root", "offset", "length", "entry", "exit", "flaw"]
_HAS_SUSPECT_BOUNDARY = "reason IS NOT NULL AND exit IS NOT NULL"


class ExportResult(NamedTuple):
    """The `records` of valid documents, and `(file_path, reason)` of rejected ones in `refused`."""

    records: DataFrame
    refused: DataFrame


def _with_file_lookup(
    df: DataFrame,
    folder: str,
    name: str,
    ddl_type: str,
    lookup_fn: Callable[[MarkupFile, dict], object],
) -> DataFrame:
    """Add a column with the result of applying `lookup_fn` to each row's file."""
    filesystem, base_path = resolve_filesystem(df.sparkSession, folder)
    output_field = StructField(name, DataType.fromDDL(ddl_type))
    arrow_type = to_arrow_type(output_field.dataType)

    def apply_lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                with filesystem.open_input_file(
                    f"{base_path}/{row['file_path']}"
                ) as file:
                    result = pa.array([lookup_fn(MarkupFile(file), row)], arrow_type)
                yield batch.slice(row_index, 1).append_column(name, result)

    return df.mapInArrow(apply_lookup, StructType([*df.schema, output_field]))


def _find_root(
    name: str, file: MarkupFile, _row: dict
) -> tuple[int | None, bytes | None]:
    """Return the root's offset and, if its name matches, that name in the file's encoding."""
    offset = file.root_offset()
    found = offset is not None and file.find(
        start_tag_pattern(name), offset, offset + file.width
    )
    if not found:
        return offset, None
    return offset, file.read(
        *(offset + unit_index * file.width for unit_index in found[1].span(1))
    )


def _find_split_boundary(record: str, file: MarkupFile, stretch: dict) -> int | None:
    if not stretch["start"]:
        return 0
    start = max(stretch["start"], stretch["root"]["start"] + file.width)
    found = file.find(start_tag_pattern(record), start, stretch["end"])
    return found and found[0]


def _cut(listing_df: DataFrame, folder: str, feed: Feed, split_bytes: int) -> DataFrame:
    """Compute splits that cover each listed file and start at candidate record boundaries."""
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    root_lookup_args = "root", "start long, name binary", partial(_find_root, feed.root)
    files_df = _with_file_lookup(
        listing_df.repartition(parallelism), folder, *root_lookup_args
    )
    # Use an even length so that no byte range starts in the middle of a UTF-16 code unit.
    range_bytes = split_bytes + split_bytes % 2
    ranges_df = files_df.selectExpr(
        "file_path",
        "root",
        "length AS file_length",
        f"explode(sequence(0L, IF(root.name IS NULL, 0L, length - 1), {range_bytes:d}L)) AS start",
    ).withColumn("end", least(col("start") + range_bytes, "file_length"))
    boundaries_df = _with_file_lookup(
        ranges_df.repartition(parallelism),
        folder,
        "offset",
        "long",
        partial(_find_split_boundary, feed.record),
    )
    next_boundary = lead("offset").over(
        Window.partitionBy("file_path").orderBy("offset")
    )
    return (
        boundaries_df.where("offset IS NOT NULL")
        .withColumn("next_cut", next_boundary)
        .selectExpr(
            "file_path",
            "root",
            "offset",
            "coalesce(next_cut, file_length) - offset AS length",
            f"IF(offset = 0, NULL, {_RECORD_BOUNDARY_STATE}) AS entry",
            f"IF(next_cut IS NULL, NULL, {_RECORD_BOUNDARY_STATE}) AS exit",
            "CASE WHEN root.start IS NULL THEN 'malformed: no element found'"
            f" WHEN root.name IS NULL THEN 'wrong_root: the root is not {feed.root}' END AS flaw",
        )
    )


def _wrap_split_as_document(file: MarkupFile, piece: dict) -> bytes | None:
    """Read a split and add the markup its entry and exit states need to form a full document."""
    if piece["flaw"]:
        return None
    root = piece["root"]
    entry_state = piece["entry"]
    exit_state = piece["exit"]
    start_tag, end_tag = (
        file.encode(prefix) + root["name"] + file.encode(">") for prefix in ("<", "</")
    )
    parts = [file.read(piece["offset"], piece["offset"] + piece["length"])]
    if entry_state:
        section_markup = file.encode(
            entry_state["section"] and entry_state["section"] + "continued "
        )
        root_tags = start_tag if entry_state["depth"] else start_tag + end_tag
        parts[:0] = file.read(0, root["start"]), root_tags, section_markup
    if exit_state:
        section_markup = file.encode(" " + SECTION_DELIMITERS[exit_state["section"]])
        parts += section_markup, end_tag if exit_state["depth"] else b""
    return b"".join(parts)


def _parse_splits(
    splits_df: DataFrame, folder: str, feed: Feed, fields: dict[str, Field]
) -> tuple[DataFrame, int]:
    """Return one row per `record` or recordless split, and the count of failed non-final splits."""
    documents_df = _with_file_lookup(
        materialize_listing(splits_df),
        folder,
        "content",
        "binary",
        _wrap_split_as_document,
    )
    parsed_df = parse_files(
        documents_df, feed.root, records=feed.each_record(**fields)
    ).select(
        *_SPLIT_COLUMNS,
        coalesce("flaw", error_reason()).alias("reason"),
        array_size("records").alias("record_count"),
        "records",
    )
    records_df = unnest(parsed_df, "records", "piece_pos", "record", outer=True)
    with setting(
        splits_df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        _BATCH_BYTES,
    ):
        return materialize_with_metric(
            records_df, "export-pieces", count_if(expr(_HAS_SUSPECT_BOUNDARY))
        )


def _first_row_per_split(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("piece_pos = 0 OR piece_pos IS NULL").drop("record")


def _scan_split(file: MarkupFile, piece: dict) -> list[tuple]:
    start = max(piece["offset"], piece["root"]["start"])
    end = piece["offset"] + piece["length"]
    return [(section, file.skim(start, end, section)) for section in SECTION_DELIMITERS]


def _resolve_split_boundaries(skimmed: pa.Table) -> pa.Table:
    """Resolve one document's boundary states, merging splits that divide a child of the root."""
    resolved_splits, section, depth = [], "", 0
    for split in skimmed.sort_by("offset").to_pylist():
        if depth > 1:
            resolved_splits[-1]["length"] += split["length"]
        else:
            resolved_splits.append(
                split
                | {"entry": resolved_splits[-1]["exit"] if resolved_splits else None}
            )
        section, depth_delta = dict(split["endings"])[section].values()
        depth += depth_delta
        resolved_splits[-1]["exit"] = split["exit"] and {
            "section": section,
            "depth": depth,
        }
    if section or depth:
        resolved_splits = [
            resolved_splits[0]
            | {"flaw": f"malformed: {section or 'a tag'} has no counterpart"}
        ]
    return pa.Table.from_pylist(resolved_splits, skimmed.select(_SPLIT_COLUMNS).schema)


def _reparse_misaligned_splits(
    parsed_df: DataFrame, folder: str, feed: Feed, fields: dict[str, Field]
) -> DataFrame:
    """Reparse splits with misaligned boundaries and replace their rows in `parsed_df`."""
    suspect_files_df = (
        parsed_df.where(_HAS_SUSPECT_BOUNDARY).select("file_path").distinct()
    )
    splits_df = materialize_listing(
        _first_row_per_split(parsed_df)
        .join(suspect_files_df, "file_path", "left_semi")
        .select(_SPLIT_COLUMNS)
    )
    transitions_type = "map<string, struct<section: string, deeper: long>>"
    scanned_df = _with_file_lookup(
        splits_df, folder, "endings", transitions_type, _scan_split
    )
    resolved_df = materialize(
        scanned_df.groupBy("file_path").applyInArrow(
            _resolve_split_boundaries, splits_df.schema
        ),
        "cuts",
    )
    reparsed_df, _ = _parse_splits(
        resolved_df.subtract(splits_df), folder, feed, fields
    )
    stale_splits_df = materialize(
        splits_df.subtract(resolved_df).select("file_path", "offset"), "false-cuts"
    )
    return parsed_df.join(
        stale_splits_df, ["file_path", "offset"], "left_anti"
    ).unionByName(reparsed_df)


def read_exports(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    fields: dict[str, Field],
    pattern: str = ALL_FILES_PATTERN,
    split_bytes: int = SPLIT_BYTES,
) -> ExportResult:
    """Read `file_path`, `record_pos` and `fields` for each record in the matching documents.

    A truncated or otherwise invalid document is rejected entirely. The output does not depend on
    `split_bytes`. A task holds that many bytes in memory at a time, plus the prolog and the bytes
    between two consecutive record start tags. Records must be direct children of the root.
    """
    if feed.under:
        raise ValueError("an export's records must be the children of its root")
    splits_df = _cut(list_files(spark, folder, pattern), folder, feed, split_bytes)
    parsed_df, suspect_count = _parse_splits(splits_df, folder, feed, fields)
    if suspect_count:
        parsed_df = _reparse_misaligned_splits(parsed_df, folder, feed, fields)

    # Run these windows over one narrow row per split rather than over the records.
    file_window = Window.partitionBy("file_path")
    running_count = F.sum("record_count").over(file_window.orderBy("offset"))
    split_stats_df = _first_row_per_split(parsed_df).select(
        "file_path",
        "offset",
        (running_count - col("record_count")).alias("first_pos"),
        count("reason").over(file_window).alias("faults"),
    )
    records_df = (
        parsed_df.where("piece_pos IS NOT NULL")
        .join(split_stats_df.where("faults = 0"), ["file_path", "offset"])
        .selectExpr("file_path", "first_pos + piece_pos AS record_pos", "record.*")
    )
    errors_by_file = parsed_df.where("reason IS NOT NULL").groupBy("file_path")
    return ExportResult(
        records_df, errors_by_file.agg(min_by("reason", "offset").alias("reason"))
    )
