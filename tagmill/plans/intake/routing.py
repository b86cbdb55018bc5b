"""Routes the files in a mixed folder to per-feed raw tables by root element."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, map_from_arrays, when

from tagmill.functions.fields import NAME, TREE, each_child, struct_of
from tagmill.operators.lateral import unnest
from tagmill.operators.records import store_trees, stored_columns
from tagmill.plans.landing import with_rejection_reason
from tagmill.sinks.tables import Run
from tagmill.sources.documents import FILE_KEY, parse_files
from tagmill.sources.feeds import FEEDS, Feed
from tagmill.sources.folder import read_folder

QUARANTINE_SUFFIX = "_quarantine"
ROUTES_SUFFIX = "_routes"


def _lookup_by_root_name(values_by_root: dict[str, str]) -> Column:
    lookup = map_from_arrays(
        lit(list(values_by_root)), lit(list(values_by_root.values()))
    )
    return lookup[col("root_name")]


def route_folder(run: Run, folder: str, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Write a raw table `<run>_<feed>` per feed, and return each file's route.

    Routing ignores path, extension and encoding. Invalid files are written with their raw bytes to
    `<run>_quarantine`, and files with an unknown root are routed as `other`. A file is flagged as
    `misfiled` if it is outside the folder named after its feed.
    """
    parsed = parse_files(
        read_folder(run.spark, folder),
        children=each_child(None, struct_of(tag=NAME, tree=TREE)),
    )
    record_tag = _lookup_by_root_name({feed.root: feed.record for feed in feeds})
    records = F.filter("children", lambda child: child.tag == record_tag).tree
    feed_name = _lookup_by_root_name({feed.root: feed.name for feed in feeds})
    validated = with_rejection_reason(
        parsed.withColumn("records", records).drop("children")
    )
    files = validated.withColumn(
        "feed", when(col("reason").isNull(), feed_name)
    ).selectExpr(
        "*",
        "coalesce(feed, IF(reason IS NULL, 'other', 'quarantine')) AS route",
        "IF(feed IS NULL, 0L, size(records)) AS record_count",
        "startswith(file_path, feed || '/') IS FALSE AS misfiled",
    )
    # Explode each file into a route row, followed by its record rows or one quarantine row.
    items = expr("IF(reason IS NULL, array_prepend(records, NULL), array(NULL, NULL))")
    rows = unnest(files.withColumn("records", items), "records", "item", "tree")
    rows = store_trees(rows, "tree")
    layer = when(col("item") == 0, ROUTES_SUFFIX).otherwise(concat(lit("_"), "route"))

    columns_by_layer = {
        ROUTES_SUFFIX: ["file_path", "route", "record_count", "misfiled"],
        QUARANTINE_SUFFIX: [*FILE_KEY, "content", "reason"],
    }
    for feed in feeds:
        feed_columns = [feed.position, *stored_columns(feed.raw_column)]
        values = [col("item") - 1, *map(col, stored_columns("tree"))]
        rows = rows.withColumns(dict(zip(feed_columns, values)))
        columns_by_layer[f"_{feed.name}"] = ["file_path", *feed_columns]
    run.write_split(rows, layer, columns_by_layer)
    return run.read(ROUTES_SUFFIX)
