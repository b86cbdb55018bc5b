"""Queries over the portfolio feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmill.operators.records import tree_json
from tagmill.plans.portfolio import holdings, load, prices
from tagmill.queries.defaults import scratch_table_name, scratch_run
from tagmill.sources.feeds import PORTFOLIO


def portfolio_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portfolio files and return the flat table of stocks."""
    base = scratch_table_name(spark, "stocks")
    return load.load_portfolios(spark, PORTFOLIO.location(data_dir), base).rows


def portfolio_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each raw stock record and return it as JSON with its document's namespace."""
    raw_df = load.land_portfolios(
        PORTFOLIO.read(spark, data_dir), scratch_run(spark, "stocks")
    )
    return raw_df.select(
        "file_id",
        "stock_pos",
        raw_df["PORTFOLIO_NAMESPACE"].alias("portfolio_namespace"),
        tree_json(PORTFOLIO.raw_column).alias("portfolio_stock"),
    )


def portfolio_declared_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stock with Spark's built-in XML parser, using the declared schema."""
    return load.parse_stocks_with_schema(PORTFOLIO.read(spark, data_dir))


def portfolio_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, high, low and close (OHLC) prices per listing and day."""
    return prices.daily_prices(PORTFOLIO.read(spark, data_dir))


def portfolio_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing prices with the last price known at delivery time."""
    return prices.forward_fill_prices(PORTFOLIO.read(spark, data_dir))


def portfolio_holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks that each sender added or removed between consecutive portfolios."""
    return holdings.detect_holding_changes(PORTFOLIO.read(spark, data_dir))
