"""Load portfolio files into a raw table of complete stock records and a typed flat table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, substring_index

from tagmill.functions.casts import cast_error_message
from tagmill.functions.fields import attribute, each_child
from tagmill.operators.project import Projection, project
from tagmill.operators.reshape import flatten_structs, rename_paths, to_records
from tagmill.plans.landing import Landing, LoadResult
from tagmill.plans.portfolio.stocks import LISTING_FIELDS, PRICE_TEXT
from tagmill.sinks.tables import FLAT_SUFFIX, Run
from tagmill.sources.builtin import TEXT_FRAGMENTS_SCHEMA, own_text, parse_column
from tagmill.sources.documents import IS_VALID, open_files, parse_files
from tagmill.sources.feeds import PORTFOLIO
from tagmill.sources.folder import read_folder

PREVIEW_SIZE = 12
NAMESPACE_FIELDS = {"PORTFOLIO_NAMESPACE": attribute("xmlns:dt")}

_FLAT_COLUMNS = (
    Projection("exchange", ["@exchange"]),
    Projection("name", ["name"]),
    Projection("price", ["price"], "double"),
)
_DECLARED_SCHEMA = f"""
    `@xmlns:dt` string,
    stock array<struct<`@exchange`: string,
                       name: array<struct<{TEXT_FRAGMENTS_SCHEMA}>>,
                       symbol: array<struct<{TEXT_FRAGMENTS_SCHEMA}>>,
                       price: array<struct<`@dt:dt`: string, {TEXT_FRAGMENTS_SCHEMA}>>>>"""
_DECLARED_RENAMES = {
    "portfolio.@xmlns:dt": "portfolio_namespace",
    "portfolio.stock.@exchange": "exchange",
    "portfolio.stock.name": "names",
    "portfolio.stock.symbol": "symbols",
    "portfolio.stock.price": "prices",
}


def land_portfolios(files: DataFrame, run: Run) -> DataFrame:
    """Write and return the raw table for all valid files. Nothing is cast, so any price is accepted."""
    return Landing(
        PORTFOLIO, files, repeated=list(NAMESPACE_FIELDS), fields=NAMESPACE_FIELDS
    ).write(run)


def load_portfolios(
    spark: SparkSession,
    source: DataFrame | str,
    base: str,
    run_time: datetime | None = None,
) -> LoadResult:
    """Write a run's raw, flat and rejected tables, overwriting any with the same run time.

    `source` is a delivery table, a folder or a file. A non-numeric price rejects the entire file.
    The result rows contain `exchange`, `name` and `price`, read from the flat table.
    """
    run = Run.stamped(spark, base, run_time)
    raw = Landing(
        PORTFOLIO,
        open_files(spark, source),
        refusals=[cast_error_message(col("prices"), "double")],
        repeated=list(NAMESPACE_FIELDS),
        fields={"prices": each_child(PORTFOLIO.record, PRICE_TEXT), **NAMESPACE_FIELDS},
    ).write(run)
    run.write(
        {
            FLAT_SUFFIX: project(raw, PORTFOLIO.raw_column, _FLAT_COLUMNS).drop(
                "cast_failures"
            )
        }
    )
    return LoadResult(
        run,
        run.read(FLAT_SUFFIX).select([column.name for column in _FLAT_COLUMNS]),
        PREVIEW_SIZE,
    )


def scan_stocks(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read uncast stock records and their source paths from valid files matching `pattern`."""
    files = read_folder(spark, folder, pattern)
    return PORTFOLIO.records(files, **LISTING_FIELDS, price_text=PRICE_TEXT).select(
        "file_path",
        substring_index("file_path", "/", -1).alias("file_name"),
        PORTFOLIO.position,
        *LISTING_FIELDS,
        "price_text",
    )


def parse_stocks_with_schema(files: DataFrame) -> DataFrame:
    """Parse stocks from a delivery table's valid files using Spark's parser and the declared schema.

    This is what a consumer with a fixed schema sees: undeclared fields are dropped. Nothing is cast.
    """
    valid_files = parse_files(
        files, PORTFOLIO.root, records=PORTFOLIO.record_count()
    ).filter(IS_VALID)
    documents = parse_column(
        valid_files.select("file_id", "xml_text"),
        "xml_text",
        PORTFOLIO.root,
        _DECLARED_SCHEMA,
    )
    stocks = to_records(flatten_structs(documents), PORTFOLIO.position)
    flattened = rename_paths(flatten_structs(stocks), _DECLARED_RENAMES).select(
        "file_id",
        PORTFOLIO.position,
        "portfolio_namespace",
        "exchange",
        own_text(get("names", 0)).alias("name"),
        own_text(get("symbols", 0)).alias("symbol"),
        get("prices", 0)["@dt:dt"].alias("price_type"),
        own_text(get("prices", 0)).alias("price_text"),
    )
    # Deduplicate repeated files last to avoid shuffling whole documents.
    return flattened.distinct()
