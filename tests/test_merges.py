"""Tests for incremental merges with late-arriving batches, replays and failed commits."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tagmill.plans.catalog.merge import BookHistory, LatestBooks
from tagmill.plans.meter.corrections import CorrectedReadings
from tagmill.session import setting
from tagmill.sinks import store
from tests.helpers import (
    assert_rows_equal,
    deliveries,
    get_shuffle_row_counts,
    count_rows_written,
    inject_commit_failure,
)
from tests.samples import book, catalog, channel, channels, interval_set


def test_late_and_replayed_batches_do_not_overwrite_newer_books(spark, tmp_path):
    older_xml = catalog(book("a", title="old", genre="Sea"), book(None), book(""))
    older_df = deliveries(spark, older_xml, None)
    newer_df = deliveries(spark, catalog(book("a", title="new"), book("b")), first_id=5)
    table = LatestBooks(spark, str(tmp_path))
    for batch_df in (newer_df, older_df, older_df):
        table.merge(batch_df)

    books_df = table.books().selectExpr(
        "book_id", "title", "genre", "hour(first_arrived_at)"
    )
    assert_rows_equal(books_df, [("a", "new", None, 0), ("b", None, None, 5)])
    assert_rows_equal(table.set_aside().drop("reason"), [(0, 1), (0, 2), (1, None)])


def test_failed_merge_preserves_existing_books(spark, tmp_path):
    LatestBooks(spark, str(tmp_path)).merge(deliveries(spark, catalog(book("a"))))
    next_batch_df = deliveries(spark, catalog(book("b")), first_id=1)
    with pytest.raises(InterruptedError):
        inject_commit_failure(LatestBooks(spark, str(tmp_path)), "before").merge(
            next_batch_df
        )

    table = LatestBooks(spark, str(tmp_path))
    assert_rows_equal(table.books().select("book_id"), [("a",)])
    table.merge(next_batch_df)
    assert_rows_equal(table.books().select("book_id"), [("a",), ("b",)])


def test_history_closes_open_versions_and_rejects_late_files(spark, tmp_path):
    history = BookHistory(spark, str(tmp_path))
    initial_df = deliveries(spark, catalog(book("a", price="1.50"), book("b")))
    history.extend(initial_df)
    prices = ("1.5", "2", "1.5")
    history.extend(
        deliveries(spark, *[catalog(book("a", price=p)) for p in prices], first_id=1)
    )
    with pytest.raises(ValueError, match="already reaches past"):
        history.extend(initial_df)

    versions_df = history.versions().selectExpr(
        "book_id", "version_no", "price", "hour(valid_from)", "hour(valid_to)"
    )
    book_a_versions = [("a", 1, 1.5, 0, 2), ("a", 2, 2.0, 2, 3), ("a", 3, 1.5, 3, None)]
    assert_rows_equal(versions_df, [*book_a_versions, ("b", 1, None, 0, None)])


def test_correction_replaces_interval_set_without_rewriting_rows(spark, tmp_path):
    daily_sets = [interval_set(day, 1, 2, 3) for day in (1, 2)]
    original_df = deliveries(
        spark, channels(*[channel(f"{n}:1", *daily_sets) for n in range(12)])
    )
    correction_xml = channels(
        channel("0:1", interval_set(2, 9)), channel("", interval_set(2, 9))
    )
    correction_df = deliveries(spark, correction_xml, "no xml", first_id=1)
    table = CorrectedReadings(spark, str(tmp_path))
    for batch_df in (original_df, correction_df, original_df, correction_df):
        table.merge(batch_df)
    assert count_rows_written(table, "readings") == 12 * 6 + 1

    expected = [(datetime(2024, 11, 1, 4), 3, 6.0), (datetime(2024, 11, 2, 4), 1, 9.0)]
    for step in (lambda: None, table.compact, lambda: table.merge(original_df)):
        step()
        totals_df = table.set_totals().filter("servicepointchannelid = '0:1'")
        assert_rows_equal(
            totals_df.select("period_start", "reading_count", "value_sum"), expected
        )
        assert table.readings().count() == 12 * 6 - 2
        assert_rows_equal(
            table.set_aside().drop("reason"), [(1, 1, 0), (2, None, None)]
        )


def test_merge_reads_latest_sets_only_when_writing(spark, tmp_path):
    files_df = deliveries(spark, channels(channel("0:1", interval_set(1, 1))), None)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        CorrectedReadings(spark, str(tmp_path)).merge(files_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # One job parses, two select the latest sets, one gathers rejected records, and three write.
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 7


def test_totals_shuffle_interval_sets_instead_of_readings(spark, tmp_path):
    table = CorrectedReadings(spark, str(tmp_path))
    for value, days in [(1, (1, 2)), (2, (2,))]:
        sets = [interval_set(day, *[value] * 96) for day in days]
        table.merge(deliveries(spark, channels(channel("0:1", *sets)), first_id=value))

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        totals_df = table.set_totals().select("file_id", "reading_count", "value_sum")
        assert_rows_equal(totals_df, [(1, 96, 96.0), (2, 96, 192.0)])
        assert max(get_shuffle_row_counts(totals_df)) == 3


def test_totals_handle_empty_files_duplicates_and_null_ids(spark, tmp_path):
    table = CorrectedReadings(spark, str(tmp_path))
    assert_rows_equal(table.set_totals(), [])
    table.merge(deliveries(spark))
    table.merge(
        deliveries(spark, None, "", channels(channel(None, interval_set(1, 1))))
    )
    assert_rows_equal(table.set_totals(), [])

    channel_with_correction = channel(
        "0:1", interval_set(1, 1, 2, 3), interval_set(1, "", "N/A")
    )
    batch_df = deliveries(spark, channels(channel_with_correction), first_id=3)
    table.merge(batch_df.union(batch_df))
    for hour, other_channels in [(4, []), (5, [channel("2:1")])]:
        xml = channels(*other_channels, channel("1:1", interval_set(1, hour)))
        files_df = deliveries(spark, xml, first_id=hour)
        table.merge(files_df.withColumn("file_id", lit(None).cast("bigint")))

    totals_df = table.set_totals().drop("period_start", "period_end")
    assert_rows_equal(totals_df, [("0:1", 3, 2, None), ("1:1", None, 2, 9.0)])
    assert_rows_equal(table.set_aside().select("file_id"), [(0,), (1,), (2,)])


def test_failed_merge_preserves_existing_readings(spark, tmp_path):
    original_df, correction_df = (
        deliveries(
            spark, channels(channel("0:1", interval_set(1, value))), first_id=value
        )
        for value in (1, 2)
    )
    table = CorrectedReadings(spark, str(tmp_path))
    table.merge(original_df)
    with pytest.raises(InterruptedError):
        inject_commit_failure(CorrectedReadings(spark, str(tmp_path)), "before").merge(
            correction_df
        )
    assert_rows_equal(table.readings().select("reading_value"), [(1.0,)])

    table.compact()
    table.merge(correction_df)
    assert_rows_equal(table.readings().select("reading_value"), [(2.0,)])


def test_batch_writes_only_affected_books_and_versions(spark, tmp_path):
    books = LatestBooks(spark, f"{tmp_path}/a")
    history = BookHistory(spark, f"{tmp_path}/b")
    initial_df = deliveries(
        spark, catalog(*[book(str(book_id)) for book_id in range(50)])
    )
    for batch_df in (
        initial_df,
        deliveries(spark, catalog(book("1"), book("2", title="new")), first_id=1),
    ):
        books.merge(batch_df)
        history.extend(batch_df)
    assert (count_rows_written(books, "books"), books.books().count()) == (52, 50)
    assert (count_rows_written(history, "versions"), history.versions().count()) == (
        52,
        51,
    )


def test_compaction_limits_directories_scanned(spark, tmp_path, monkeypatch):
    class SumStore(store.Store):
        def condense(self, table, df):
            return df.groupBy("key").sum("n").toDF("key", "n")

    monkeypatch.setattr(store, "MERGE_AT", 3)
    sum_store = SumStore(spark, str(tmp_path))
    directory_counts = []
    for batch_id in range(10):
        with sum_store.commit("batch") as commit:
            commit.write(sums=spark.sql(f"SELECT {batch_id % 2} AS key, 1L AS n"))
        paths = sum_store.appended("sums", "key int, n long").inputFiles()
        directory_counts.append(len({path.rpartition("/")[0] for path in paths}))
    assert directory_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows_equal(sum_store.current("sums", "key int, n long"), [(0, 5), (1, 5)])
