"""Maintains each stock's latest price, handling duplicate and out-of-order portfolio files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagmill.operators.ranking import latest
from tagmill.plans.portfolio.prices import latest_prices
from tagmill.plans.portfolio.stocks import LISTING_KEY
from tagmill.sinks.store import Store
from tagmill.streaming.follow import start_aggregate_stream, deduplicate_within_batches


class LatestPrices(Store):
    """Stores the price table. Streaming state holds processed file keys and one row per listing."""

    def condense(self, table: str, df: DataFrame) -> DataFrame:
        return latest(df, LISTING_KEY, ["quote_count"])

    def prices(self) -> DataFrame:
        """Return each listing's latest quote, with its overall price range and quote count."""
        return self.current(
            "prices",
            "exchange string, symbol string, price double, file_id bigint,"
            " arrived_at timestamp_ntz, low_price double, high_price double, quote_count bigint",
        )

    def start(
        self, files_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over portfolio files; see `start_stream`."""
        prices_df = latest_prices(deduplicate_within_batches(files_df, "file_id"))
        return start_aggregate_stream(prices_df, self, "prices", trigger_interval)
