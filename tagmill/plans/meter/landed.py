"""Process raw channel trees landed as JSON by runs whose source files are no longer available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    octet_length,
    replace,
    when,
)

from tagmill.functions import trees
from tagmill.functions.casts import wall_time
from tagmill.functions.fields import Field, attribute, struct_of, only_child
from tagmill.functions.outlines import member_json, member_kind, members
from tagmill.operators.lateral import flatten, unnest, with_columns_no_pushdown
from tagmill.operators.records import (
    mark_all_variant,
    field_from_json,
    has_json_fallback,
    json_column,
    read_trees,
)
from tagmill.plans.landing import LoadResult
from tagmill.plans.meter.layers import (
    RAW_CHANNEL_COLUMN,
    STORED_SET_FIELDS,
    flat_layer,
    get_set_trees,
    stage_layer,
)
from tagmill.plans.meter.load import PREVIEW_SIZE
from tagmill.plans.meter.measures import MEASURE_COLUMNS, staging_cast_error
from tagmill.plans.meter.sets import CHANNEL_ID, DECLARED_COUNT, HEADER_FIELDS, each_set
from tagmill.sinks.tables import (
    FLAT_SUFFIX,
    REJECTED_SUFFIX,
    STAGE_SUFFIX,
    Run,
    validate_table_name,
)
from tagmill.sources.deliveries import ensure_parallelism

LANDED_SCHEMA = "run_id bigint, run_table string, channels_channel string"

_RAW_JSON = json_column(RAW_CHANNEL_COLUMN)
# JSON within both bounds cannot exceed the variant limits on key length or nesting depth.
_SAFE_BYTES, _SAFE_BRACKETS = 50_000, 990


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed table as a raw layer with `run_id` and, for valid JSON, the stored tree."""
    json_text = col("channels_channel")
    byte_count = octet_length(json_text)
    bracket_count = byte_count - octet_length(
        replace(replace(json_text, lit("{")), lit("["))
    )
    # Check the bounds first so that filtering for JSON fallback rows skips parsing most values.
    needs_fallback = (
        (byte_count > _SAFE_BYTES) | (bracket_count > _SAFE_BRACKETS)
    ) & trees.from_json(json_text).isNull()
    landed = ensure_parallelism(spark.read.schema(LANDED_SCHEMA).parquet(path))
    landed = landed.withColumn(_RAW_JSON, when(needs_fallback, json_text))
    parsed = with_columns_no_pushdown(landed, tree=trees.from_json(json_text))
    return parsed.selectExpr("run_id", f"tree AS {RAW_CHANNEL_COLUMN}", _RAW_JSON)


def register_raw_view(raw: DataFrame, name: str) -> DataFrame:
    """Register a raw layer as the temporary view `name` and return the view.

    SQL queries access the trees by path, e.g. `CHANNELS_CHANNEL:ChannelID['@ServicePointChannelID']`.
    """
    raw.createOrReplaceTempView(validate_table_name(name))
    return raw.sparkSession.table(name)


def stage_landed(raw: DataFrame, run: Run, with_subtrees: bool = True) -> LoadResult:
    """Complete interrupted runs by writing their staging table via a temporary flat table.

    A `run_id` with any cast error is excluded from staging and recorded in the rejected table.
    """
    if not has_json_fallback(raw, RAW_CHANNEL_COLUMN):
        raw = mark_all_variant(raw, RAW_CHANNEL_COLUMN)
    parsed = read_trees(
        raw,
        RAW_CHANNEL_COLUMN,
        channel=struct_of(**HEADER_FIELDS, sets=each_set(**STORED_SET_FIELDS)),
    )
    cast_errors = with_columns_no_pushdown(
        parsed, reason=staging_cast_error(array("channel"))
    )
    cast_errors = cast_errors.filter("reason IS NOT NULL")
    run.write(
        {
            REJECTED_SUFFIX: cast_errors.groupBy("run_id").agg(
                F.min("reason").alias("reason")
            )
        }
    )
    accepted = raw.join(run.read(REJECTED_SUFFIX), "run_id", "left_anti")
    run.write({FLAT_SUFFIX: flat_layer(accepted, lean=not with_subtrees)})
    run.write({STAGE_SUFFIX: stage_layer(run.read(FLAT_SUFFIX), with_subtrees)})
    run.drop(FLAT_SUFFIX)
    columns = ["run_id", "reading_startdate", "reading_enddate", *MEASURE_COLUMNS]
    return LoadResult(run, run.read(STAGE_SUFFIX).select(columns), PREVIEW_SIZE)


def extract_nested_paths(raw: DataFrame) -> DataFrame:
    """Extract each channel's ID, declared count and readings by nested key path.

    Key lookups do not traverse arrays, so for a channel with multiple sets, `set_kind` is the only
    populated set-level field.
    """

    def nest_under_set(field: Field) -> Field:
        return only_child(
            "ContiguousIntervalSets", only_child("ContiguousIntervalSet", field)
        )

    fields = {
        CHANNEL_ID: only_child("ChannelID", attribute("ServicePointChannelID")),
        "set_kind": only_child(
            "ContiguousIntervalSets", member_kind("ContiguousIntervalSet")
        ),
        "declared_count": nest_under_set(DECLARED_COUNT),
        "reading_kind": nest_under_set(only_child("Readings", member_kind("Reading"))),
        "reading_json": nest_under_set(only_child("Readings", member_json("Reading"))),
    }
    return read_trees(raw, RAW_CHANNEL_COLUMN, **fields).select("run_id", *fields)


def _extract_members_from_variants(raw: DataFrame) -> DataFrame:
    channel = col(RAW_CHANNEL_COLUMN)
    member = col("member_value")
    channel_id = {CHANNEL_ID: HEADER_FIELDS[CHANNEL_ID].from_tree(channel)}
    channels = with_columns_no_pushdown(raw, sets=get_set_trees(channel), **channel_id)
    kind = trees.kind(member)
    return flatten(
        unnest(channels, "sets", "set_pos", "tree"), col("tree"), "member"
    ).select(
        "run_id",
        CHANNEL_ID,
        "set_pos",
        col("member_key").alias("key"),
        kind.alias("kind"),
        when(kind == "scalar", trees.text(member)).alias("text"),
        trees.attribute(member, "StartTime").alias("attribute"),
    )


def _extract_members_from_json(raw: DataFrame) -> DataFrame:
    fields = struct_of(
        **{CHANNEL_ID: HEADER_FIELDS[CHANNEL_ID]},
        sets=each_set(members=members("StartTime")),
    )
    fallback_rows = raw.filter(isnotnull(_RAW_JSON)).withColumn(
        "read", field_from_json(_RAW_JSON, fields)
    )
    sets = unnest(fallback_rows.select("run_id", "read.*"), "sets", "set_pos")
    return sets.select("run_id", CHANNEL_ID, "set_pos", inline("members"))


def explode_set_members(raw: DataFrame) -> DataFrame:
    """Return one row per attribute or child of each set, flagging children with a StartTime."""
    set_members = _extract_members_from_variants(raw)
    if has_json_fallback(raw, RAW_CHANNEL_COLUMN):
        set_members = set_members.unionByName(_extract_members_from_json(raw))
    return set_members.select(
        "run_id",
        CHANNEL_ID,
        "set_pos",
        col("key").alias("member_key"),
        coalesce("kind", lit("empty")).alias("member_kind"),
        col("text").alias("member_text"),
        isnotnull("attribute").alias("has_start"),
        wall_time(col("attribute")).alias("mon_start"),
    )
