"""Queries over documents that have no declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tagmill.plans.adhoc import discovery, flatten, load, nodes
from tagmill.plans.mapped import FeedMapping, load_mapped
from tagmill.queries.defaults import SPLIT_DATE, scratch_table_name, scratch_run
from tagmill.sinks.evolving import EvolvingTables
from tagmill.sources.deliveries import arrived, read_deliveries

RENAMES = {
    "export.body.book.@id": "BOOK_ID",
    "quotes.@exchange": "EXCHANGE_NAME",
    "catalog.book": "CATALOG_BOOK",
}
# Book exports have a header and a list of books, which may contain nested books.
EXPORT_MAPPING = {
    "root": "export",
    "columns": [
        {
            "name": "created_at",
            "path": ["header", "created"],
            "data_type": "timestamp_ntz",
        },
        {"name": "office_code", "path": ["header", "origin", "office", "code"]},
    ],
    "levels": [
        {
            "path": ["body", "book"],
            "position": "book_pos",
            "columns": [
                {"name": "book_id", "path": ["@id"]},
                {"name": "title", "path": ["title"]},
                {"name": "price", "path": ["price"], "data_type": "double"},
            ],
        },
        {
            "path": ["includes", "book"],
            "position": "item_pos",
            "columns": [
                {"name": "item_id", "path": ["@id"]},
                {"name": "item_price", "path": ["price"], "data_type": "double"},
            ],
        },
    ],
}


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, f"{data_dir}/adhoc_files.parquet")


def xml_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to JSON."""
    return flatten.parse_json_trees(_files(spark, data_dir))


def dotted_path_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document to dotted paths and values without exploding lists."""
    return flatten.flatten_to_paths(_files(spark, data_dir))


def lists_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document to one row per list index."""
    return flatten.load_aligned_rows(
        _files(spark, data_dir), scratch_run(spark, "documents")
    )


def xml_node_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element, with a reference to its parent."""
    return nodes.build_node_table(_files(spark, data_dir))


def records_at_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every book at any nesting depth, with its shelf label."""
    return nodes.find_books_with_shelf(_files(spark, data_dir))


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path with its counts and inferred type."""
    return discovery.discover_schema(_files(spark, data_dir))


def sampled_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequency of each path from a 20% sample of the files."""
    return discovery.sample_schema(_files(spark, data_dir))


def document_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct document structures."""
    return discovery.discover_layouts(_files(spark, data_dir))


def path_column_names(
    spark: SparkSession, data_dir: str, renames: Mapping[str, str] = RENAMES
) -> DataFrame:
    """Assign a unique, SQL-safe column name to every path."""
    return discovery.assign_column_names(_files(spark, data_dir), renames)


def any_xml_wide_load(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Load one wide table per root element in two batches, and return every populated cell."""
    files = _files(spark, data_dir)
    tables = EvolvingTables(spark, scratch_table_name(spark, "wide"))
    load.load_wide(arrived(files, before=split), tables, "earlier")
    load.load_wide(arrived(files, since=split), tables, "later")
    cells = explode("values").alias("path", "path_value")
    return load.read_loaded_tables(tables, load.WIDE_KEY_SCHEMA).select(
        "table_name", "file_id", cells
    )


def any_xml_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load linked tables, and return all their rows with their keys and JSON-encoded values."""
    tables = EvolvingTables(spark, scratch_table_name(spark, "linked"))
    load.load_linked(_files(spark, data_dir), tables, "everything")
    return load.read_loaded_tables(tables, load.LINKED_KEY_SCHEMA).selectExpr(
        "* EXCEPT (values)",
        "to_json(map_from_entries(sort_array(map_entries(values)))) AS row_json",
    )


def mapped_feed_load(
    spark: SparkSession, data_dir: str, mapping: Mapping = EXPORT_MAPPING
) -> DataFrame:
    """Load the documents that a mapping describes, and return their staging table."""
    files = _files(spark, data_dir)
    base = scratch_table_name(spark, "mapped")
    return load_mapped(spark, files, base, mapping=FeedMapping.from_dict(mapping)).rows
