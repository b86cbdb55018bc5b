"""Build the flat meter layer from raw channel trees, and the staging layer from the flat layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    isnull,
    map_filter,
    map_values,
    size,
    struct,
    transform,
    when,
)

from tagmill.functions import trees
from tagmill.functions.arrays import bind_once
from tagmill.functions.casts import wall_time
from tagmill.functions.fields import ATTRIBUTES, TREE, count, first, struct_of
from tagmill.functions.outlines import member_json
from tagmill.operators.lateral import unnest
from tagmill.operators.records import (
    mark_all_variant,
    field_from_json,
    has_json_fallback,
    json_column,
    read_trees,
    store_trees,
    stored_columns,
)
from tagmill.plans.meter.measures import (
    MEASURE_UPPER_BOUND,
    MEASURE_VALUES,
    stage_measures,
)
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    HEADER_FIELDS,
    SPANS,
    each_reading,
    each_set,
)
from tagmill.sources.feeds import METER

RAW_CHANNEL_COLUMN = METER.raw_column
ALL_SETS_COLUMN = "contig_interval_sets"
SET_COLUMN = "contig_interval_set"
SUBTREE_COLUMNS = (ALL_SETS_COLUMN, SET_COLUMN, "readings", "reading")

_SPAN_SCHEMA = "struct<`@StartTime`: string, `@EndTime`: string>"


def _get_sets_subtree(channel: Column) -> Column:
    return trees.child(channel, "ContiguousIntervalSets")


def _get_set_items(sets_subtree: Column) -> Column:
    return trees.items(sets_subtree, "ContiguousIntervalSet")


def get_set_trees(channel: Column) -> Column:
    """Return a channel's interval sets as an array of trees."""
    return _get_set_items(_get_sets_subtree(channel))


def _extract_spans(interval_set: Column) -> Column:
    """Extract StartTime and EndTime from every child of a set, whether single or repeated."""
    single = map_values(trees.at(interval_set, as_type=f"map<string, {_SPAN_SCHEMA}>"))
    repeated = map_values(
        trees.at(interval_set, as_type=f"map<string, array<{_SPAN_SCHEMA}>>")
    )
    spans = coalesce(concat(single, flatten(array_compact(repeated))), array())
    return spans.cast("array<struct<start_time: string, end_time: string>>")


def _extract_attribute_values(reading: Column) -> Column:
    """Extract all attribute values of the readings in a `reading` subtree as strings."""

    def get_attribute_values(members: Column) -> Column:
        return map_values(map_filter(members, lambda key, _: key.startswith("@")))

    readings = array_compact(trees.items(reading, as_type="map<string, string>"))
    return flatten(transform(readings, get_attribute_values))


def _extract_set_attribute_values(interval_set: Column) -> Column:
    return bind_once(
        trees.at(trees.child(interval_set, "Readings"), "Reading"),
        _extract_attribute_values,
    )


def _extract_reading_members(interval_set: Column) -> Column:
    """Extract a map of members for each reading in a set, or null for a reading with none."""
    # Full paths avoid copying intermediate subtrees. At most one path resolves, because
    # `Readings` is either a single element or an array.
    paths = ("Readings", "Reading"), ("Readings", 0, "Reading")
    matches = [
        trees.items(interval_set, *path, as_type="map<string, string>")
        for path in paths
    ]
    return concat(*matches)


def _explode_attributes(sets: DataFrame) -> DataFrame:
    """Explode `members`. Generators support codegen, unlike filtering the maps with lambdas."""
    return (
        sets.selectExpr("* EXCEPT (members)", "explode(members) AS members")
        .selectExpr("* EXCEPT (members)", "explode(members) AS (member, the_measure)")
        .withColumn(
            "the_measure", expr("IF(startswith(member, '@'), the_measure, NULL)")
        )
        .drop("member")
    )


# The set fields needed for staging, extended to also work on stored trees.
STORED_SET_FIELDS = {
    "spans": SPANS._replace(from_tree=_extract_spans),
    "numbers": MEASURE_VALUES._replace(from_tree=_extract_set_attribute_values),
}
_PREFIXED_ATTRIBUTES = ATTRIBUTES._replace(
    read=lambda element: [("@" + name, text) for name, text in element.items()]
)
_READING_MEMBERS = each_reading(_PREFIXED_ATTRIBUTES)._replace(
    from_tree=_extract_reading_members
)


def _cast_header(header: Mapping[str, Column] | Column) -> dict[str, Column]:
    return {
        "reading_startdate": wall_time(header["start_date"]),
        "reading_enddate": wall_time(header["end_date"]),
        "ch_timezone": header["ch_timezone"],
        CHANNEL_ID: header[CHANNEL_ID],
    }


def _explode_sets_with_subtree(channels: DataFrame, lean: bool) -> DataFrame:
    """Explode `sets`, keeping `all_sets` on every row or, if `lean`, only on a channel's first."""

    def build_subtree_struct(interval_set: Column, set_pos: Column) -> Column:
        all_sets = when((set_pos == 0) | (not lean), col("all_sets"))
        return struct(all_sets.alias(ALL_SETS_COLUMN), interval_set.alias(SET_COLUMN))

    padded_sets = expr("IF(size(sets) > 0, sets, array(NULL))")
    sets = channels.withColumns(
        {
            "set_count": size("sets").cast("long"),
            "sets": transform(padded_sets, build_subtree_struct),
        }
    )
    # The arrays are never empty, but `outer` stops Catalyst from inferring a non-empty filter
    # that would evaluate each one twice.
    return unnest(sets.drop("all_sets"), "sets", "set_pos", outer=True)


def _flatten_variants(raw: DataFrame, lean: bool) -> DataFrame:
    channel = col(RAW_CHANNEL_COLUMN)
    header = _cast_header(
        {name: field.from_tree(channel) for name, field in HEADER_FIELDS.items()}
    )
    channels = raw.withColumns({**header, "all_sets": _get_sets_subtree(channel)})
    channels = channels.withColumn("sets", _get_set_items(col("all_sets")))
    sets = (
        _explode_sets_with_subtree(
            channels.drop(*stored_columns(RAW_CHANNEL_COLUMN)), lean
        )
        .withColumn("readings", trees.child(col(SET_COLUMN), "Readings"))
        .withColumn("reading", trees.at(col("readings"), "Reading"))
    )
    return mark_all_variant(sets, *SUBTREE_COLUMNS)


def _flatten_json(raw: DataFrame, lean: bool) -> DataFrame:
    reading = first("Readings", member_json("Reading"))
    sets = each_set(whole=TREE, readings=first("Readings", TREE), reading=reading)
    fields = struct_of(
        **HEADER_FIELDS, all_sets=first("ContiguousIntervalSets", TREE), sets=sets
    )
    channel = col(RAW_CHANNEL_COLUMN)
    channels = raw.withColumn(
        RAW_CHANNEL_COLUMN, field_from_json(json_column(RAW_CHANNEL_COLUMN), fields)
    )
    channels = channels.withColumns(
        {
            **_cast_header(channel),
            "all_sets": channel["all_sets"],
            "sets": channel["sets"],
        }
    )
    interval_set = col(SET_COLUMN)
    json_subtrees = _explode_sets_with_subtree(
        channels.drop(*stored_columns(RAW_CHANNEL_COLUMN)), lean
    ).withColumns(
        {
            SET_COLUMN: interval_set["whole"],
            "readings": interval_set["readings"],
            "reading": interval_set["reading"],
        }
    )
    return store_trees(json_subtrees, *SUBTREE_COLUMNS)


def flat_layer(raw: DataFrame, lean: bool = False) -> DataFrame:
    """Return one row per set, with the channel's typed header and the four `SUBTREE_COLUMNS`.

    A channel without sets keeps one row, with `set_pos` 0. Repeating the all-sets subtree on every
    row is quadratic in the number of sets, so `lean` keeps it only on each channel's first row.
    """
    if not has_json_fallback(raw, RAW_CHANNEL_COLUMN):
        return _flatten_variants(raw, lean)
    is_variant = isnull(json_column(RAW_CHANNEL_COLUMN))
    fallback_rows = _flatten_json(raw.filter(~is_variant), lean)
    # A union takes its schema from the left side, so the variant-only side must not come first.
    return fallback_rows.unionByName(_flatten_variants(raw.filter(is_variant), lean))


def summarize_subtrees(flat: DataFrame) -> DataFrame:
    """Replace the flat layer's subtree columns with each set's `reading_count`."""
    with_counts = read_trees(flat, "readings", reading_count=count("Reading"))
    return with_counts.drop(*stored_columns(*SUBTREE_COLUMNS))


def stage_layer(
    flat: DataFrame, with_subtrees: bool, below: float | None = MEASURE_UPPER_BOUND
) -> DataFrame:
    """Extract the flat layer's measures along with its header columns; see `stage_measures`.

    `with_subtrees` repeats the channel's sets and the measure's parent set on every row. This
    requires a flat layer built with `lean=False`.
    """
    columns_to_drop = ("readings", "reading") if with_subtrees else SUBTREE_COLUMNS
    sets = read_trees(
        flat, SET_COLUMN, spans=STORED_SET_FIELDS["spans"], members=_READING_MEMBERS
    )
    return stage_measures(
        sets.drop(*stored_columns(*columns_to_drop)), below, _explode_attributes
    )
