"""Schema discovery for unknown documents: paths, types, layouts and column names."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    forall,
    inline,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
)

from tagmill.functions.casts import to_date, to_number, wall_time
from tagmill.functions.outlines import paths
from tagmill.functions.strings import ascii_upper, to_sql_identifier
from tagmill.sinks.scratch import materialize_with_metric
from tagmill.sources.documents import good, parse_files

# Double underscores are reserved for the rank suffix that disambiguates duplicate names.
_COLUMN_NAME_PATTERN = re.compile(r"(?!.*__)[A-Za-z_]\w*", re.ASCII)


def _with_paths(files: DataFrame, with_values: bool) -> DataFrame:
    return good(parse_files(files, paths=paths(with_values)))


def _infer_value_type(values: Column) -> Column:
    """Aggregate arrays of values to the narrowest type that represents them all losslessly."""
    type_checks = {
        "boolean": lambda value: value.isin("true", "false"),
        "integer": lambda value: value.rlike(r"\A-?\d{1,18}\z"),
        "number": lambda value: to_number(value).isNotNull(),
        "date": lambda value: to_date(value).isNotNull(),
        "time": lambda value: wall_time(value).isNotNull(),
    }
    has_leading_zero = bool_or(exists(values, lambda value: value.rlike(r"\A0\d")))
    inferred_type = when(F.max(size(values)) == 0, "none").when(
        has_leading_zero, "string"
    )
    for type_name, predicate in type_checks.items():
        inferred_type = inferred_type.when(
            bool_and(forall(values, predicate)), type_name
        )
    return inferred_type.otherwise("string")


def discover_schema(files: DataFrame) -> DataFrame:
    """Return each path with its counts and inferred value type. Lists have `max_repeat` above 1."""
    return (
        _with_paths(files, with_values=True)
        .select(inline("paths"))
        .groupBy("path")
        .agg(
            count("*").alias("file_count"),
            F.sum("occurrences").alias("occurrences"),
            F.sum(size("values")).alias("value_count"),
            F.max("max_repeat").cast("long").alias("max_repeat"),
            _infer_value_type(col("values")).alias("value_type"),
        )
    )


def sample_schema(files: DataFrame, num_buckets: int = 5, seed: int = 0) -> DataFrame:
    """Estimate the fraction of files that contain each path by parsing only a sample.

    Files are hashed by id into `num_buckets` buckets, so the sample is deterministic regardless
    of partitioning. The sample is the first bucket that contains a valid file.
    """
    bucket = pmod(xxhash64("file_id", lit(seed)), lit(num_buckets))
    # Every file is also counted under a null path, so the same aggregation gives the sample size.
    path = explode(array_append("paths.path", lit(None).cast("string"))).alias("path")
    for bucket_id in range(num_buckets):
        sampled = _with_paths(
            files.filter(bucket == bucket_id), with_values=False
        ).select(path)
        counts, row_count = materialize_with_metric(
            sampled.groupBy("path").count(), "sample", count("*")
        )
        if row_count:
            break
    sample_size = counts.filter("path IS NULL").select("count").scalar()
    return counts.filter("path IS NOT NULL").select(
        "path",
        (col("count") / sample_size).alias("file_share"),
        sample_size.alias("sample_files"),
    )


def discover_layouts(files: DataFrame) -> DataFrame:
    """Return one row per distinct set of paths, with its first file and file and sender counts."""
    layout_hash = sha2(array_join(sort_array("paths.path"), " "), 256)
    return (
        _with_paths(files, with_values=False)
        .groupBy(
            layout_hash.alias("layout"), size("paths").cast("long").alias("path_count")
        )
        .agg(
            F.min("file_id").alias("first_file_id"),
            min_by("root_name", "file_id").alias("root_name"),
            count("*").alias("file_count"),
            count_distinct("sender_id").alias("sender_count"),
        )
        .select(
            "first_file_id", "root_name", "path_count", "file_count", "sender_count"
        )
    )


def assign_column_names(
    files: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Assign a unique, SQL-safe column name to every path that has a value.

    Names come from `renames`, falling back to `to_sql_identifier`. When names collide
    (case-insensitively), all but the first get the suffix `__2`, `__3` and so on.
    """
    base_name = to_sql_identifier("path")
    if renames:
        if unsafe := [
            name
            for name in renames.values()
            if not _COLUMN_NAME_PATTERN.fullmatch(name)
        ]:
            raise ValueError(f"not safe as column names: {unsafe}")
        rename_map = map_from_arrays(lit(list(renames)), lit(list(renames.values())))
        base_name = coalesce(rename_map[col("path")], base_name)
    rank = row_number().over(Window.partitionBy(ascii_upper("base")).orderBy("path"))
    return (
        _with_paths(files, with_values=True)
        .select(inline("paths"))
        .filter("size(values) > 0")
        .groupBy("path")
        .agg(count("*").alias("file_count"))
        .withColumn("base", base_name)
        .withColumn("rank", rank)
        .selectExpr(
            "path",
            "IF(rank = 1, base, base || '__' || rank) AS column_name",
            "file_count",
        )
    )
