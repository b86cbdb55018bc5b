"""Price history derived from the portfolios of all senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, struct, when

from tagmill.operators.timeline import Timeline, max_before
from tagmill.plans.portfolio.stocks import (
    LISTING_KEY,
    STOCK_ORDER,
    get_listed_stocks,
    get_quotes,
)
from tagmill.sinks.scratch import materialize
from tagmill.sources.deliveries import delivery_blocks


def daily_prices(files: DataFrame) -> DataFrame:
    """Return open, high, low and close (OHLC) per listing and arrival date, with the previous close."""
    sort_key = struct(*STOCK_ORDER)
    daily_ohlc = (
        get_quotes(files)
        .groupBy(*LISTING_KEY, col("arrived_at").cast("date").alias("price_day"))
        .agg(
            min_by("price", sort_key).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", sort_key).alias("close_price"),
            count("*").alias("quote_count"),
        )
    )
    # Each window partition has one row per day, regardless of how often the stock is quoted.
    by_listing = Window.partitionBy(*LISTING_KEY).orderBy("price_day")
    return daily_ohlc.withColumn("previous_close", lag("close_price").over(by_listing))


def latest_prices(files: DataFrame) -> DataFrame:
    """Return each listing's latest quote, price range and quote count. Supports streaming input."""
    latest_quote = max_by(
        struct("price", "file_id", "arrived_at"), struct(*STOCK_ORDER)
    )
    return (
        get_quotes(files)
        .groupBy(*LISTING_KEY)
        .agg(
            latest_quote.alias("last"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            count("*").alias("quote_count"),
        )
        .select(*LISTING_KEY, "last.*", "low_price", "high_price", "quote_count")
    )


def forward_fill_prices(files: DataFrame) -> DataFrame:
    """Return each listed stock that is missing a price, with the latest quote as of its arrival."""
    stocks = materialize(get_listed_stocks(files), "stocks")
    stocks = stocks.withColumn("unpriced", col("price").isNull())
    # Sort quotes first on ties so that they can fill records with the same arrival time.
    order_by = ["arrived_at", "unpriced", "file_id", "stock_pos"]
    timeline = Timeline(LISTING_KEY, order_by, delivery_blocks("unpriced")).fitted_to(
        stocks
    )
    quote = when(~col("unpriced"), struct(*STOCK_ORDER, "price"))
    filled = timeline.with_running(
        stocks, keep=col("unpriced"), source=max_before(quote)
    )
    return filled.selectExpr(
        "file_id",
        "stock_pos",
        *LISTING_KEY,
        "source.price AS filled_price",
        "source.file_id AS source_file_id",
        "source.arrived_at AS source_arrived_at",
    )
