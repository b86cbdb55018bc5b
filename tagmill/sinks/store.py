"""Parquet tables that persist across batches and are updated atomically.

Each batch writes only its own rows to a new folder, then appends a commit log entry listing the
folders that make up each table. A failed batch therefore leaves the tables unchanged, and a
replayed batch can be detected by its label. Nothing is overwritten or deleted. A store supports
only one writer at a time.

Once a table has `MERGE_AT` folders of the same generation, they are compacted into one folder of
the next generation. After n batches, a reader opens O(log n) folders and each row has been
rewritten O(log n) times.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagmill.session import empty_dataframe, run_concurrently
from tagmill.storage import CommitLog

MERGE_AT = 8


class Commit:
    """The pending writes of one batch, invisible to readers until committed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.schemas: dict[str, StructType] = {}
        self.replaced: set[str] = set()

    def write(self, **tables: DataFrame) -> None:
        """Append rows to the given tables."""
        write_jobs = [
            partial(df.write.parquet, f"{self._folder}/{table}")
            for table, df in tables.items()
        ]
        run_concurrently(self._spark, write_jobs)
        self.schemas |= {table: df.schema for table, df in tables.items()}

    def replace(self, **tables: DataFrame) -> None:
        """Replace the entire contents of the given tables."""
        self.write(**tables)
        self.replaced |= tables.keys()

    def read(self, table: str) -> DataFrame:
        """Read the rows that this commit has written to `table`."""
        return self._spark.read.schema(self.schemas[table]).parquet(
            f"{self._folder}/{table}"
        )


class Store:
    """A set of Parquet tables tracked by a commit log."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._journal = CommitLog(spark, f"{self.location}/journal")

    def condense(self, table: str, rows: DataFrame) -> DataFrame:
        """Merge the rows appended by several batches. No-op by default; override for keyed tables."""
        return rows

    def last_commit(self) -> tuple[int, str | None]:
        """Return the number of completed commits and the label of the latest one."""
        entry = self._journal.latest()
        return entry.get("number", 0), entry.get("label")

    def _scan(self, segments: list[dict], schema: StructType | str) -> DataFrame:
        paths = [f"{self.location}/{segment['folder']}" for segment in segments]
        reader = self.spark.read.schema(schema)
        return reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)

    def appended(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table's committed rows as stored, without merging them."""
        return self._scan(
            self._journal.latest().get("tables", {}).get(table, []), schema
        )

    def current(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table's current state, merging rows across batches with `condense`."""
        return self.condense(table, self.appended(table, schema))

    def _merged(
        self, table: str, segments: list[dict], schema: StructType
    ) -> list[dict]:
        while (
            len(segments) >= MERGE_AT
            and segments[-MERGE_AT]["generation"] == segments[-1]["generation"]
        ):
            folder = f"commits/{uuid.uuid4().hex}/{table}"
            compacted_df = self.condense(
                table, self._scan(segments[-MERGE_AT:], schema)
            )
            compacted_df.write.parquet(f"{self.location}/{folder}")
            segments[-MERGE_AT:] = [
                {"folder": folder, "generation": segments[-1]["generation"] + 1}
            ]
        return segments

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Atomically commit the tables written within the block, unless the block raises."""
        folder = f"commits/{uuid.uuid4().hex}"
        commit = Commit(self.spark, f"{self.location}/{folder}")
        yield commit
        previous_entry = self._journal.latest()
        tables = previous_entry.get("tables", {})
        for table, schema in commit.schemas.items():
            retained_segments = (
                [] if table in commit.replaced else tables.get(table, [])
            )
            new_segment = {"folder": f"{folder}/{table}", "generation": 0}
            tables[table] = self._merged(
                table, [*retained_segments, new_segment], schema
            )
        commit_number = previous_entry.get("number", 0) + 1
        self._journal.append(
            {"number": commit_number, "label": label, "tables": tables}
        )
