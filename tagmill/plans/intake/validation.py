"""Detects files and values that would fail a load, and recovers records from malformed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    expr,
    flatten,
    inline,
    lit,
    map_entries,
    struct,
    transform,
)

from tagmill.functions.casts import is_uncastable
from tagmill.functions.fields import ATTRIBUTES, TREE, each_child
from tagmill.operators.lateral import unnest
from tagmill.plans.meter.measures import VALIDATION_FIELDS, staging_cast_error
from tagmill.plans.meter.sets import HEADER_FIELDS, SPANS, each_reading, each_set
from tagmill.plans.portfolio.stocks import PRICE_TEXT
from tagmill.sinks.scratch import materialize
from tagmill.sinks.tables import publish_table
from tagmill.sources.documents import FILE_KEY, IS_INVALID, document_column, parse_files
from tagmill.sources.feeds import METER, PORTFOLIO, Feed, union_across_feeds


def _validate_feed(feed: Feed, files: DataFrame) -> DataFrame:
    document_col = document_column(files)
    results = parse_files(
        files, feed.root, record_count=feed.record_count()
    ).selectExpr(
        *FILE_KEY,
        "coalesce(verdict, IF(record_count = 0, 'no_records', 'ok')) AS verdict",
        "root_name",
        "record_count",
        "detail",
        f"IF({IS_INVALID}, {document_col}, NULL) AS {document_col}",
    )
    return feed.once_per_file(results)


def validate(
    files_by_feed: Mapping[Feed, DataFrame], quarantine_table: str
) -> DataFrame:
    """Return each file's validation result, and overwrite `quarantine_table` with invalid files.

    `verdict` is `missing`, `blank`, `malformed`, `wrong_root`, `no_records` or `ok`. Quarantined
    files keep their original content.
    """
    results = materialize(union_across_feeds(files_by_feed, _validate_feed), "verdicts")
    invalid_files = results.filter("record_count IS NULL").drop("record_count")
    publish_table(quarantine_table, invalid_files)
    return results.select(
        "feed", "file_id", "verdict", "root_name", "record_count", "detail"
    )


def _cast_failures(
    values: Column, target_type: str, set_pos: Column, reading_pos: Column
) -> Column:
    """Return a struct for each value present in the map `values` that fails to cast."""
    return transform(
        F.filter(
            map_entries(values), lambda entry: is_uncastable(entry.value, target_type)
        ),
        lambda entry: struct(
            set_pos.alias("set_pos"),
            reading_pos.alias("reading_pos"),
            entry.key.alias("field_name"),
            entry.value.alias("raw_value"),
            lit(target_type).alias("target_type"),
        ),
    )


def _channel_cast_failures() -> Column:
    """Return cast failures in a channel's dates, then in its sets' times and Reading attributes."""
    null_pos = lit(None).cast("int")

    def find_set_failures(interval_set: Column, set_pos: Column) -> Column:
        def find_span_failures(span: Column) -> Column:
            times = [lit("StartTime"), span.start_time, lit("EndTime"), span.end_time]
            return _cast_failures(create_map(times), "timestamp", set_pos, null_pos)

        def find_reading_failures(reading: Column, reading_pos: Column) -> Column:
            return _cast_failures(reading, "double", set_pos, reading_pos)

        span_failures = transform(interval_set.spans, find_span_failures)
        return flatten(
            concat(
                span_failures, transform(interval_set.readings, find_reading_failures)
            )
        )

    dates = expr("map('StartDate', start_date, 'EndDate', end_date)")
    header_failures = _cast_failures(dates, "timestamp", null_pos, null_pos)
    return concat(header_failures, flatten(transform("sets", find_set_failures)))


def find_cast_failures(meter_files: DataFrame, portfolio_files: DataFrame) -> DataFrame:
    """Locate each value that would fail a numeric or timestamp cast during a load."""
    # Field names and positions are expensive to extract, so reparse only the few failing files.
    parsed = METER.parse(meter_files, channels=METER.each_record(**VALIDATION_FIELDS))
    failing_files = parsed.filter(
        staging_cast_error(col("channels")).isNotNull()
    ).select(meter_files.columns)
    sets = each_set(spans=SPANS, readings=each_reading(ATTRIBUTES))
    meter_failures = METER.records(failing_files, **HEADER_FIELDS, sets=sets).select(
        lit(METER.name).alias("feed"),
        "file_id",
        col(METER.position).alias("record_pos"),
        inline(_channel_cast_failures()),
    )
    portfolio_failures = (
        PORTFOLIO.records(portfolio_files, raw_value=PRICE_TEXT)
        .filter(is_uncastable(col("raw_value"), "double"))
        .selectExpr(
            f"'{PORTFOLIO.name}' AS feed",
            "file_id",
            f"{PORTFOLIO.position} AS record_pos",
            "'price' AS field_name",
            "raw_value",
            "'double' AS target_type",
        )
    )
    return meter_failures.unionByName(portfolio_failures, allowMissingColumns=True)


def _recover_complete_records(feed: Feed, files: DataFrame) -> DataFrame:
    parsed = parse_files(
        files, feed.root, salvage=True, records=each_child(feed.record, TREE)
    )
    recovered = feed.once_per_file(
        parsed.filter("size(records) > 0").select(*FILE_KEY, "records")
    )
    return unnest(recovered.drop("file_path"), "records", "record_pos", "record_json")


def salvage_records(files_by_feed: Mapping[Feed, DataFrame], table: str) -> DataFrame:
    """Overwrite `table` with the records recovered from malformed files, and return it.

    A record is recovered if its element closes before the file's parse error.
    """
    records = union_across_feeds(files_by_feed, _recover_complete_records)
    publish_table(table, records)
    return records.sparkSession.table(table)
