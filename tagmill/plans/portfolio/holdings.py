"""Build a change feed from each sender's successive portfolio snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_except,
    col,
    concat,
    inline,
    lit,
    struct,
    substring_index,
    transform,
)

from tagmill.operators.timeline import Timeline
from tagmill.plans.portfolio.stocks import LISTING_FIELDS, build_listing_key
from tagmill.sources.deliveries import DELIVERY_ORDER, delivery_blocks
from tagmill.sources.documents import good
from tagmill.sources.feeds import PORTFOLIO

# `array_except` hashes strings but compares structs pairwise, so each listing key is encoded as a
# single string. XML cannot contain this character.
_SEPARATOR = "\x1f"


def _holding_key(stock: Column) -> Column:
    key = build_listing_key(stock.exchange, stock.symbol)
    return concat(key.exchange, lit(_SEPARATOR), key.symbol)


def _diff_holdings(left_col: str, right_col: str, change_kind: str) -> Column:
    return transform(
        array_except(left_col, right_col),
        lambda holding: struct(
            substring_index(holding, _SEPARATOR, 1).alias("exchange"),
            substring_index(holding, _SEPARATOR, -1).alias("symbol"),
            lit(change_kind).alias("change_kind"),
        ),
    )


def detect_holding_changes(files: DataFrame) -> DataFrame:
    """Return the listings `added` or `removed` between each sender's consecutive valid files."""
    parsed = PORTFOLIO.parse(
        files.filter("sender_id IS NOT NULL"),
        stocks=PORTFOLIO.each_record(**LISTING_FIELDS),
    )
    holdings = array_compact(transform("stocks", _holding_key))
    snapshots = good(parsed).select(
        "sender_id", *DELIVERY_ORDER, holdings.alias("held")
    )
    timeline = Timeline(["sender_id"], DELIVERY_ORDER, delivery_blocks()).fitted_to(
        files
    )
    snapshot_pairs = timeline.with_previous(
        snapshots, "previous", struct("file_id", "held")
    )
    changes = concat(
        _diff_holdings("held", "previous.held", "added"),
        _diff_holdings("previous.held", "held", "removed"),
    )
    snapshot_pairs = snapshot_pairs.withColumn(
        "previous_file_id", col("previous.file_id")
    )
    return snapshot_pairs.select("*", inline(changes)).select(
        "file_id", "exchange", "symbol", "sender_id", "previous_file_id", "change_kind"
    )
