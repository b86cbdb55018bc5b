"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tagmill.sinks.store import Store
from tagmill.sources.deliveries import DELIVERY_SCHEMA
from tests.brute_force.documents import table

START = datetime(2024, 11, 1)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples. Timestamps are timezone-aware regardless of the system time zone."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _sort_key(row: tuple) -> tuple:
    floats = [round(value, 7) for value in row if isinstance(value, float)]
    return [str(value) for value in row if not isinstance(value, float)], floats


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, with a float tolerance for summation order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(tuple, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"


def format_schema(df: DataFrame) -> str:
    return ", ".join(map(" ".join, df.dtypes))


def run_with_schema_check(
    query: Callable, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a predefined query, check it against its documented schema and return the result."""
    expected_schemas = (
        Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    )
    result_df = query(spark, data_dir)
    assert (
        f"{query.__name__}: {format_schema(result_df)}" in expected_schemas
    ), format_schema(result_df)
    return result_df


def deliveries(spark: SparkSession, *texts: str | None, first_id: int = 0) -> DataFrame:
    """Build a deliveries DataFrame for one sender. File ID n arrives n hours after `START`."""
    rows = [
        (file_id, 1, f"{file_id}.xml", START + timedelta(hours=file_id), text)
        for file_id, text in enumerate(texts, first_id)
    ]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def write_stage_files(data_dir: str, output_dir: Path) -> str:
    """Write each `stage_files` row to a file, with its modification time set to `arrived_at`."""
    for row in table(data_dir, "stage_files"):
        write_files(output_dir, {row["file_path"]: row["content"]})
        mtime_ns = (
            (row["arrived_at"] - datetime(1970, 1, 1))
            // timedelta(microseconds=1)
            * 1000
        )
        os.utime(output_dir / row["file_path"], ns=(mtime_ns, mtime_ns))
    return str(output_dir)


def table_names(spark: SparkSession, database: str) -> set[str]:
    tables = spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").collect()
    return {row.tableName for row in tables}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Execute the query and return each shuffle's row count, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return [float(count) for count in counts]


def count_rows_written(store: Store, name: str) -> int:
    """Count the rows written to a store table across all commits."""
    return store.spark.read.parquet(f"{store.location}/commits/*/{name}").count()


def inject_commit_failure(store: Store, failure_point: str) -> Store:
    """Patch a store to raise `InterruptedError` just `before` or `after` publishing a commit."""
    original_commit = store.commit

    @contextmanager
    def failing_commit(label: str):
        with original_commit(label) as pending:
            yield pending
            if failure_point == "before":
                raise InterruptedError
        raise InterruptedError

    store.commit = failing_commit
    return store
