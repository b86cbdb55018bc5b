"""Lists and reads the files of a shared folder on the executors.

Spark's file sources silently skip empty files and names that start with `_` or `.`, hold the whole
listing in one process, and cannot read only the paths selected by a join. An ingestion job must
account for every file, so this module represents the listing as a regular DataFrame.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, zeroifnull
from pyspark.sql.types import BinaryType, StructField, StructType

from tagmill.sinks.scratch import materialize_with_metric
from tagmill.storage import Folder

ALL_FILES_PATTERN = "**"

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, length bigint, arrived_at timestamp_ntz"
)
_LEVELS_PER_JOB = 4
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 32 << 10


def resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI as Spark would, returning the file system and the path within it."""
    uri = Folder(spark, folder).uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class GlobPattern:
    """A case-sensitive glob that matches entire relative paths.

    `*` matches any characters except a slash, and a `**` segment matches any number of segments.
    """

    def __init__(self, pattern: str) -> None:
        segments = pattern.split("/")
        segment_regexes = [
            (
                "(?:[^/]+/)*"
                if segment == "**"
                else re.escape(segment).replace(r"\*", "[^/]*") + "/"
            )
            for segment in segments
        ]
        num_folder_segments = (
            len(segment_regexes) if segments[-1] == "**" else len(segment_regexes) - 1
        )
        self._files = re.compile("".join(segment_regexes))
        self._folders = re.compile(
            "|".join(
                "".join(segment_regexes[: i + 1]) for i in range(num_folder_segments)
            )
        )

    def admits(self, path: str, is_folder: bool) -> bool:
        """Return whether a file matches, or a folder could contain matching files."""
        return (self._folders if is_folder else self._files).fullmatch(
            path + "/"
        ) is not None


def _iter_entries(system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. PyArrow lists eagerly, so local mounts stream via `os.scandir`."""
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(fs.FileSelector(folder))


def _expand_folder_batches(
    system: fs.FileSystem,
    base: str,
    pattern: GlobPattern,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_matching_entries(folders: list[str]) -> Iterator[tuple]:
        for folder in folders:
            for info in _iter_entries(system, f"{base}/{folder}"):
                path = (folder and folder + "/") + info.base_name
                if pattern.admits(
                    path, is_folder := info.type == fs.FileType.Directory
                ):
                    yield path, is_folder, info.size, (info.mtime_ns or 0) // 1000

    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        entries = iter_matching_entries(
            batch["file_path"].filter(batch["is_folder"]).to_pylist()
        )
        while page := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*page)), batch.schema)


def expand_folders(
    entries_df: DataFrame, folder: str, pattern: str, num_partitions: int
) -> DataFrame:
    """Replace each folder row with its matching children, listed across `num_partitions` tasks."""
    expand_batches = partial(
        _expand_folder_batches,
        *resolve_filesystem(entries_df.sparkSession, folder),
        GlobPattern(pattern),
    )
    return entries_df.repartition(num_partitions).mapInArrow(
        expand_batches, _ENTRY_SCHEMA
    )


def _build_listing(
    spark: SparkSession, folder: str, pattern: str
) -> tuple[DataFrame, int]:
    """Return a materialized file listing and its estimated read cost in bytes."""
    parallelism = spark.sparkContext.defaultParallelism
    pending_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_path",
        "true AS is_folder",
        "CAST(NULL AS bigint) AS length",
        "CAST(NULL AS timestamp_ntz) AS arrived_at",
    )
    metrics = array(count_if("is_folder"), zeroifnull(_total_read_cost()))
    file_dfs = []
    total_cost = 0
    num_pending_folders = 1
    num_partitions = 1
    while num_pending_folders:
        for _ in range(_LEVELS_PER_JOB):
            pending_df = expand_folders(pending_df, folder, pattern, num_partitions)
            num_partitions = parallelism
        entries_df, (num_pending_folders, added_cost) = materialize_with_metric(
            pending_df, "listing", metrics
        )
        file_dfs.append(entries_df.filter("NOT is_folder").drop("is_folder"))
        pending_df = entries_df.filter("is_folder")
        total_cost = total_cost + added_cost
    return reduce(DataFrame.union, file_dfs), total_cost


def list_files(
    spark: SparkSession, folder: str, pattern: str = ALL_FILES_PATTERN
) -> DataFrame:
    """List `(file_path, length, arrived_at)` for the files under `folder` that match `pattern`.

    Paths are relative to the folder, and `arrived_at` is the last modification time. No file is
    opened, and folders that cannot contain a match are pruned. The tree is traversed breadth-first,
    and folders are repartitioned at each level.
    """
    return _build_listing(spark, folder, pattern)[0]


def _read_file_batches(
    system: fs.FileSystem, base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, buffered_bytes, contents = 0, 0, []
        for end, row in enumerate(batch.to_pylist(), 1):
            with system.open_input_file(f"{base}/{row['file_path']}") as file:
                contents.append(file.read(row["length"]))
            buffered_bytes += row["length"]
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[start:end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                start, buffered_bytes, contents = end, 0, []


def _total_read_cost() -> Column:
    return F.sum(col("length") + _OPEN_COST_BYTES)


def _repartition_by_cost(listing_df: DataFrame, total_cost: int) -> DataFrame:
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(max(total_cost // _BYTES_PER_TASK, parallelism))


def materialize_listing(listing_df: DataFrame) -> DataFrame:
    """Materialize a listing so retried tasks see the same files, then repartition by read cost."""
    return _repartition_by_cost(
        *materialize_with_metric(listing_df, "listing", _total_read_cost())
    )


def with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add a `content` column with each file's bytes, up to the `length` recorded in the listing."""
    schema = StructType([*listing_df.schema, StructField("content", BinaryType())])
    return listing_df.mapInArrow(
        partial(
            _read_file_batches, *resolve_filesystem(listing_df.sparkSession, folder)
        ),
        schema,
    )


def read_folder(
    spark: SparkSession, folder: str, pattern: str = ALL_FILES_PATTERN
) -> DataFrame:
    """Read the matching files as a delivery table, with raw bytes in `content`.

    `file_id` is a hash of the path, and `sender_id` is null because the sender is unknown.
    """
    return with_content(
        _repartition_by_cost(*_build_listing(spark, folder, pattern)), folder
    ).selectExpr(
        "xxhash64(file_path) AS file_id",
        "CAST(NULL AS bigint) AS sender_id",
        "file_path",
        "arrived_at",
        "content",
    )
