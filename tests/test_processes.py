"""Tests that tables persist across processes without a metastore."""

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

from tagmill.plans.catalog.load import load_catalog
from tagmill.plans.meter.load import write_flat_layer
from tagmill.sinks.tables import Run, attach_tables
from tagmill.storage import CommitLog
from tests.helpers import assert_rows_equal, deliveries, table_names, write_files
from tests.samples import book, catalog, channel, channels, interval_set

RUN_TIME = datetime(2024, 11, 4)
RUN_TIMESTAMP = "11042024_00_00_00"


def run_in_subprocess(cwd, *commands):
    """Run CLI commands from `cwd` in a new process with default settings and return stdout."""
    script = (
        f"from tagmill.__main__ import main\nfor command in {commands!r}: main(command)"
    )
    env = os.environ | {"PYTHONPATH": str(Path(__file__).parents[1])}
    command = [sys.executable, "-c", script]
    result = subprocess.run(command, cwd=cwd, env=env, capture_output=True, timeout=600)
    assert result.returncode == 0, result.stderr.decode()[-3000:]
    return result.stdout.decode()


def test_new_process_overwrites_one_run_and_resumes_another(spark, tmp_path):
    warehouse = str(tmp_path / "tables")
    attach_tables(spark, "earlier", warehouse)
    load_catalog(
        spark, deliveries(spark, catalog(book("old"))), "earlier.books", RUN_TIME
    )
    meter_files_df = deliveries(
        spark, channels(channel("1:1", interval_set(1, 0.5, 1.5, 9)))
    )
    write_flat_layer(Run.stamped(spark, "earlier.m", RUN_TIME), meter_files_df)
    write_files(
        tmp_path,
        {"new.xml": catalog(book("new")), f"tables/half_{RUN_TIMESTAMP}/x/part-0": ""},
    )

    location_arg = f"--location={warehouse}"
    stdout = run_in_subprocess(
        tmp_path,
        ["load", "catalog", "new.xml", "books", f"--run-time={RUN_TIME}", location_arg],
        [
            "load",
            "meter",
            "gone.xml",
            "m",
            f"--run-time={RUN_TIME}",
            "--resume",
            location_arg,
        ],
        [
            "sql",
            f"SELECT sum(the_measure) * 21 FROM m_{RUN_TIMESTAMP}_stage",
            location_arg,
        ],
        ["tables", location_arg],
    )
    expected_counts = {
        f"books_{RUN_TIMESTAMP}": 1,
        f"books_{RUN_TIMESTAMP}_flat": 1,
        f"m_{RUN_TIMESTAMP}_stage": 2,
    }
    lines = {line for line in stdout.splitlines() if "\t" in line}
    assert lines == {
        f"{name}\t{row_count}\tlatest" for name, row_count in expected_counts.items()
    }
    assert "|42.0" in stdout

    attach_tables(spark, "later", warehouse)
    rejected_tables = {
        f"{base_name}_{RUN_TIMESTAMP}_rejected" for base_name in ("books", "m")
    }
    assert table_names(spark, "later") == {*expected_counts, *rejected_tables}
    assert_rows_equal(
        spark.sql(f"SELECT book_id FROM later.books_{RUN_TIMESTAMP}_flat"), [("new",)]
    )


def test_commit_log_skips_partially_written_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for i in range(9):
        assert commit_log.latest().get("n", -1) == i - 1
        commit_log.append({"n": i})
    (tmp_path / "9.json").write_text('{"n": ')
    assert commit_log.latest() == {"n": 8}
    commit_log.append({"n": 10})
    assert commit_log.latest() == {"n": 10}
