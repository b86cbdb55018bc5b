"""Test the salted join and running total on skewed data, with a third of the rows on one key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tagmill.llm.skew import salted_left_join, with_offsets
from tagmill.session import setting
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture
def hot_rows(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "40"),
    ):
        key_expr = "IF(id % 3 = 0, -1, id % 500) AS key"
        yield spark.range(9000).selectExpr(key_expr, "id", "id % 7 AS n")


def max_partition_fraction(df):
    partition_ids = [
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_salted_join_matches_left_join_without_skew(hot_rows):
    lookup_df = hot_rows.filter("key != 7").groupBy("key").count()
    joined_df = salted_left_join(hot_rows, lookup_df, ["key"], "id")
    assert_rows_equal(joined_df, collect_rows(hot_rows.join(lookup_df, "key", "left")))
    assert max_partition_fraction(joined_df) < 0.15


def test_offsets_match_window_sum_without_skew(hot_rows):
    offsets_df = with_offsets(hot_rows, "key", ["id"], "n")
    expected_offset = F.sum("n").over(Window.partitionBy("key").orderBy("id")) - col(
        "n"
    )
    assert_rows_equal(
        offsets_df, collect_rows(hot_rows.withColumn("offset", expected_offset))
    )
    assert max_partition_fraction(offsets_df) < 0.15
