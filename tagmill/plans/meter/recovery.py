"""Recover valid readings dropped by the staging upper bound, using only the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, exists, sha2, transform

from tagmill.functions.casts import to_number, wall_time
from tagmill.functions.fields import each_child, struct_of
from tagmill.operators.lateral import unnest, with_columns_no_pushdown
from tagmill.operators.records import read_trees, stored_columns, tree_json
from tagmill.plans.meter.layers import ALL_SETS_COLUMN, STORED_SET_FIELDS
from tagmill.plans.meter.measures import MEASURE_UPPER_BOUND
from tagmill.plans.meter.sets import CHANNEL_ID, VALUES
from tagmill.sinks.scratch import materialize
from tagmill.sinks.tables import disable_variant_shredding


def recover_dropped_readings(
    staging_df: DataFrame, bound: float = MEASURE_UPPER_BOUND
) -> DataFrame:
    """Return the readings at or above `bound` from a staging table that stores channel subtrees.

    Channels are deduplicated by id and sets. `mon_start` is the earliest start among the children
    of a reading's set, and `set_staged` indicates whether that set has rows in the table.
    """
    subtrees = staging_df.select(
        "file_id", "channel_pos", CHANNEL_ID, *stored_columns(ALL_SETS_COLUMN)
    )
    # A channel's rows are co-located, so nearly all duplicates are dropped before the shuffle.
    channels = subtrees.dropDuplicates(["file_id", "channel_pos"])
    with disable_variant_shredding(staging_df.sparkSession):
        channels = materialize(channels, "staged-channels")
    sets_field = each_child(
        "ContiguousIntervalSet", struct_of(**STORED_SET_FIELDS, values=VALUES)
    )
    distinct_channels = (
        read_trees(channels, ALL_SETS_COLUMN, sets=sets_field)
        .select(
            CHANNEL_ID, sha2(tree_json(ALL_SETS_COLUMN), 256).alias("digest"), "sets"
        )
        .distinct()
    )
    start = array_min(transform("spans.start_time", wall_time))
    has_measure = exists("numbers", lambda text: to_number(text) < bound)
    sets = unnest(distinct_channels, "sets", "set_pos")
    sets = with_columns_no_pushdown(
        sets, mon_start=start, set_staged=start.isNotNull() & has_measure
    )
    return (
        unnest(sets, "values", "reading_pos", "text")
        .withColumn("reading_value", to_number(col("text")))
        .filter(col("reading_value") >= bound)
        .select(
            CHANNEL_ID,
            "mon_start",
            "set_pos",
            "reading_pos",
            "reading_value",
            "set_staged",
        )
    )
