"""Tests for streaming jobs with out-of-order input, failures and restarts."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tagmill.sinks.store import Commit
from tagmill.sources.deliveries import stream_deliveries
from tagmill.sources.feeds import CATALOG, FEEDS, METER, PORTFOLIO
from tagmill.streaming.catalog import DistinctCatalogs
from tagmill.streaming.health import FeedHealth
from tagmill.streaming.meter import CorrectedUsage, MeterStage, SenderSessions
from tagmill.streaming.portfolio import LatestPrices
from tests.brute_force import intake, meter, portfolio
from tests.brute_force.documents import all_files, valid_files, group_by, table
from tests.helpers import (
    assert_rows_equal,
    deliveries,
    get_physical_plan,
    collect_rows,
    count_rows_written,
    inject_commit_failure,
)
from tests.odd_data import DELIVERIES_SCHEMA
from tests.samples import channel, channels, interval_set


@pytest.fixture
def replay(spark, data_dir, tmp_path):
    """Run a job on three out-of-order batches, restarting after a pre-commit and a post-commit failure."""

    def run_batches(job_type, *feeds):
        def run_job(job):
            streams = {
                feed: stream_deliveries(spark, str(tmp_path / feed.name))
                for feed in feeds
            }
            job.start(
                streams if len(feeds) > 1 else streams[feeds[0]]
            ).awaitTermination()

        for batch_id, failure_point in enumerate([None, "before", "after"]):
            for feed in feeds:
                rows = table(data_dir, f"{feed.name}_files")
                random.Random(0).shuffle(rows)
                (tmp_path / feed.name).mkdir(exist_ok=True)
                batch = pa.Table.from_pylist(rows[batch_id::3], DELIVERIES_SCHEMA)
                pq.write_table(batch, tmp_path / feed.name / f"{batch_id}.parquet")
            if failure_point:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_job(
                        inject_commit_failure(
                            job_type(spark, str(tmp_path / "store")), failure_point
                        )
                    )
            job = job_type(spark, str(tmp_path / "store"))
            run_job(job)
        assert job.last_commit() == (3, "batch2")
        return job

    return run_batches


def test_meter_stage(replay, data_dir):
    job = replay(MeterStage, METER)
    assert_rows_equal(job.measures(), meter.staged_by_file(data_dir))
    files = all_files(data_dir, "meter")
    rejected_files = [
        file for file in files if not file.good or meter.is_rejected(file.records)
    ]
    assert_rows_equal(
        job.quarantine().select("file_id", "xml_text"),
        [(f.id, f.text) for f in rejected_files],
    )


def test_batch_is_parsed_and_staged_in_single_pass(spark, tmp_path):
    # The malformed documents are synthetic test data.
    files_df = deliveries(
        spark, channels(channel(None, interval_set(1, 0.5))), None, "", "no xml"
    )
    input_dir = str(tmp_path / "inbox")
    job = MeterStage(spark, str(tmp_path / "store"))
    files_df.union(files_df).write.parquet(input_dir)
    query = job.start(stream_deliveries(spark, input_dir))
    query.awaitTermination()

    measures_df = job.measures().select(
        "file_id", "servicepointchannelid", "the_measure"
    )
    assert_rows_equal(measures_df, 2 * [(0, None, 0.5)])
    rejected_df = job.quarantine().select("file_id", "xml_text")
    assert_rows_equal(rejected_df, 2 * [(1, None), (2, ""), (3, "no xml")])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 8
    # One Spark job stages the batch; two more gather and write the rejected files.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 3


def test_duplicate_values_are_validated_once_and_all_staged(
    spark, tmp_path, monkeypatch
):
    plans, original_write = {}, Commit.write

    def spy_write(commit, **tables):
        plans.update({name: get_physical_plan(df) for name, df in tables.items()})
        original_write(commit, **tables)

    monkeypatch.setattr(Commit, "write", spy_write)
    # The non-numeric values are synthetic test data.
    sets = [
        interval_set(1, 0.5, 0.5),
        interval_set(1, 1, 1, "z", "a", "z"),
        interval_set(1),
        "",
    ]
    input_dir = str(tmp_path / "inbox")
    job = MeterStage(spark, str(tmp_path / "store"))
    deliveries(
        spark, *[channels(channel("1:1", set_xml)) for set_xml in sets]
    ).write.parquet(input_dir)
    job.start(stream_deliveries(spark, input_dir)).awaitTermination()

    assert_rows_equal(job.measures().select("file_id", "the_measure"), 2 * [(0, 0.5)])
    assert_rows_equal(
        job.quarantine().select("file_id", "reason"), [(1, "uncastable: no double: z")]
    )
    assert "filter(array_distinct(" in plans["stage"]


def test_corrected_usage(replay, data_dir):
    assert_rows_equal(
        replay(CorrectedUsage, METER).totals(), meter.corrected_usage(data_dir)
    )


def test_sender_sessions(replay, data_dir):
    assert_rows_equal(
        replay(SenderSessions, METER).sessions(), meter.sender_sessions(data_dir)
    )


def test_latest_prices(replay, data_dir):
    assert_rows_equal(
        replay(LatestPrices, PORTFOLIO).prices(), portfolio.latest_prices(data_dir)
    )


def test_feed_health(replay, data_dir):
    assert_rows_equal(replay(FeedHealth, *FEEDS).hours(), intake.feed_health(data_dir))


def test_deduplicates_catalogs_by_content_hash(replay, data_dir):
    job = replay(DistinctCatalogs, CATALOG)
    files = valid_files(data_dir, "catalog")
    files_by_hash = group_by(
        files, lambda file: hashlib.sha256(file.text.encode()).hexdigest()
    )
    expected = [
        (digest, pos, book.get("id"), book.one("title").text)
        for digest, copies in files_by_hash.items()
        for pos, book in enumerate(copies[0].records)
    ]
    assert_rows_equal(job.books().drop("file_id"), expected)

    sources = collect_rows(job.books().select("content_hash", "file_id").distinct())
    assert len(sources) == len({row[0] for row in expected})
    assert all(
        file_id in {f.id for f in files_by_hash[digest]} for digest, file_id in sources
    )
    invalid_file_ids = [
        (file.id,) for file in all_files(data_dir, "catalog") if not file.good
    ]
    assert_rows_equal(job.set_aside().select("file_id"), invalid_file_ids)


@pytest.mark.parametrize(
    "job_type, stored", [(LatestPrices, "prices"), (SenderSessions, "slices")]
)
def test_batch_writes_only_changed_keys(spark, tmp_path, job_type, stored):
    xml_template = '<portfolio><stock exchange="x"><symbol>{}</symbol><price>1</price></stock></portfolio>'
    input_dir = str(tmp_path / "inbox")
    job = job_type(spark, str(tmp_path / "store"))
    for first_id, file_count in [(0, 20), (20, 1)]:
        files_df = deliveries(
            spark, *map(xml_template.format, range(file_count)), first_id=first_id
        )
        files_df.withColumn("sender_id", files_df.file_id % 20).write.mode(
            "append"
        ).parquet(input_dir)
        job.start(stream_deliveries(spark, input_dir)).awaitTermination()
    assert count_rows_written(job, stored) == 21
