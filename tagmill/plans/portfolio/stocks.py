"""Parse stock records into rows for jobs that read portfolio files without landing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from tagmill.functions.casts import to_number
from tagmill.functions.fields import TEXT, attribute, first
from tagmill.functions.strings import ascii_upper
from tagmill.sources.deliveries import DELIVERY_ORDER
from tagmill.sources.feeds import PORTFOLIO

LISTING_KEY = ("exchange", "symbol")
LISTING_FIELDS = {"exchange": attribute("exchange"), "symbol": first("symbol", TEXT)}
PRICE_TEXT = first("price", TEXT)
STOCK_ORDER = (*DELIVERY_ORDER, PORTFOLIO.position)


def build_listing_key(exchange: Column, symbol: Column) -> Column:
    """Build a stock's key from its exchange and uppercased symbol.

    The key is null if either is null or the exchange is empty.
    """
    key = struct(exchange.alias("exchange"), ascii_upper(symbol).alias("symbol"))
    return when((exchange != "") & symbol.isNotNull(), key)


def get_listed_stocks(files: DataFrame) -> DataFrame:
    """Return the stock records with a valid listing key. `price` is null if it is not numeric."""
    return (
        PORTFOLIO.records(files, **LISTING_FIELDS, price=PRICE_TEXT)
        .withColumn("listing", build_listing_key(col("exchange"), col("symbol")))
        .filter("listing IS NOT NULL")
        .select(*STOCK_ORDER, "listing.*", to_number(col("price")).alias("price"))
    )


def get_quotes(files: DataFrame) -> DataFrame:
    """Return the stock records with a valid listing key and a numeric price."""
    return get_listed_stocks(files).filter("price IS NOT NULL")
