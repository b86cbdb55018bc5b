"""Tables that persist across sessions and are replaced only once the new version is fully written.

Each run has a folder of the same name under its database's location. Each layer is written once to
a new subfolder, which is then recorded in the run's commit log. The catalog holds only an external
table pointing to that subfolder, so any later session can register it again, with or without a
metastore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when
from pyspark.sql.types import StructType

from tagmill.session import setting, run_concurrently
from tagmill.storage import Folder, CommitLog

# The timestamp appended to the base name, and the suffixes of a run's tables.
RUN_TIMESTAMP_FORMAT = "%m%d%Y_%H_%M_%S"
RAW_SUFFIX = ""
FLAT_SUFFIX = "_flat"
STAGE_SUFFIX = "_stage"
REJECTED_SUFFIX = "_rejected"

_JOURNAL_DIR = "_journal"
_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)


def validate_table_name(name: str) -> str:
    """Return `name` if it is a plain `table` or `database.table`; otherwise raise `ValueError`."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"not a safe table name: {name!r}")
    return name


def sql_string_literal(text: str) -> str:
    """Escape and quote `text` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_folder(spark: SparkSession, name: str) -> Folder:
    """Return the table's folder under its database's location."""
    database, _, table = validate_table_name(name).rpartition(".")
    database_info = spark.sql(
        f"DESCRIBE DATABASE `{database or spark.catalog.currentDatabase()}`"
    )
    return Folder(spark, f"{dict(database_info.collect())['Location']}/{table.lower()}")


def disable_variant_shredding(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable variant shredding for writes within the block.

    Raw records are read back in full, so shredding them into typed columns doubles the cost of
    both the write and the read.
    """
    return setting(spark, "spark.sql.variant.inferShreddingSchema", "false")


def _is_external_table_with_schema(
    spark: SparkSession, name: str, schema: StructType
) -> bool:
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        return False
    columns = [column[:2] for column in spark.sql(f"DESCRIBE TABLE {name}").collect()]
    return columns == [
        (column.name, column.dataType.simpleString()) for column in schema
    ]


class Run:
    """One attempt to write a load's tables. Their shared timestamp isolates them from other runs."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name
        self._folder = table_folder(spark, name)
        self._journal = CommitLog(spark, f"{self._folder.uri}/{_JOURNAL_DIR}")
        self._attempt = uuid.uuid4().hex
        self._own_folders: set[str] = set()

    @classmethod
    def stamped(
        cls, spark: SparkSession, base: str, run_time: datetime | None = None
    ) -> Run:
        """Create the run `base_MMDDYYYY_HH_MM_SS`. `run_time` defaults to the current time."""
        timestamp = (run_time or datetime.now()).strftime(RUN_TIMESTAMP_FORMAT)
        return cls(spark, f"{validate_table_name(base)}_{timestamp}")

    def table(self, layer: str) -> str:
        """Return the table name for a layer."""
        return self.name + layer

    def _layers(self) -> dict[str, dict]:
        return self._journal.latest().get("layers", {})

    def has(self, layer: str) -> bool:
        """Return whether the layer is published by any attempt."""
        return layer in self._layers()

    def finished(self, layer: str) -> bool:
        """Return whether the layer was published by this attempt."""
        return self._layers().get(layer, {}).get("attempt") == self._attempt

    def reopen(self) -> Run:
        """Register the published layers in this session's catalog and resume the latest attempt."""
        self._attempt = self._journal.latest().get("attempt", self._attempt)
        for layer, metadata in self._layers().items():
            self._register(layer, metadata)
        return self

    def read(self, layer: str) -> DataFrame:
        """Read a published layer."""
        metadata = self._layers()[layer]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(f"{self._folder.uri}/{metadata['folder']}")

    def _register(self, layer: str, metadata: dict) -> None:
        """Point the layer's table at its folder. This is atomic unless the schema has changed."""
        name = self.table(layer)
        schema = StructType.fromJson(metadata["schema"])
        location = sql_string_literal(f"{self._folder.uri}/{metadata['folder']}")
        if _is_external_table_with_schema(self.spark, name, schema):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )

    def _publish(self, outputs: Mapping[str, tuple[str, StructType]]) -> None:
        layers = {
            layer: {
                "folder": folder,
                "schema": schema.toNullable().jsonValue(),
                "attempt": self._attempt,
            }
            for layer, (folder, schema) in outputs.items()
        }
        self._journal.append(
            {"attempt": self._attempt, "layers": self._layers() | layers}
        )
        for layer, metadata in layers.items():
            self._own_folders.add(metadata["folder"])
            self._register(layer, metadata)

    def write(self, layers: Mapping[str, DataFrame]) -> None:
        """Atomically create or replace the given layers."""
        outputs = {
            layer: (uuid.uuid4().hex + layer, df.schema) for layer, df in layers.items()
        }
        write_jobs = [
            partial(layers[layer].write.parquet, f"{self._folder.uri}/{folder}")
            for layer, (folder, _) in outputs.items()
        ]
        with disable_variant_shredding(self.spark):
            run_concurrently(self.spark, write_jobs)
        self._publish(outputs)

    def write_split(
        self, rows: DataFrame, layer_col: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Create or replace layers in one pass, routing each row to the layer in `layer_col`.

        `columns` maps each layer to its columns. Unlike separate writes, this needs no caching.
        """
        folder, suffixes = uuid.uuid4().hex, list(columns)
        layers_by_column = {
            name: [layer for layer in columns if name in columns[layer]]
            for name in rows.columns
        }
        projection = [
            when(layer_col.isin(layers), col(c)).alias(c)
            for c, layers in layers_by_column.items()
            if layers
        ]
        routed_df = rows.select(
            *projection, array_position(lit(suffixes), layer_col).alias("layer_no")
        )
        # Keeping one file writer open per layer avoids sorting each task's rows by layer.
        concurrent_writers = setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", "64"
        )
        with disable_variant_shredding(self.spark), concurrent_writers:
            routed_df.write.partitionBy("layer_no").parquet(
                f"{self._folder.uri}/{folder}"
            )
        outputs = {
            suffix: (
                f"{folder}/layer_no={layer_no}",
                rows.select(*columns[suffix]).schema,
            )
            for layer_no, suffix in enumerate(suffixes, 1)
        }
        for subfolder, _ in outputs.values():
            self._folder.make(subfolder)
        self._publish(outputs)

    def drop(self, *layers: str) -> None:
        """Drop the given layers. Their files are deleted only if this instance wrote them."""
        remaining = self._layers()
        folders = {
            remaining.pop(layer)["folder"] for layer in layers if layer in remaining
        }
        if folders:
            self._journal.append({"attempt": self._attempt, "layers": remaining})
        for layer in layers:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table(layer)}")
        for folder in folders & self._own_folders:
            self._folder.remove(folder)


def publish_table(name: str, rows: DataFrame) -> None:
    """Create or replace a single table. A failed write leaves the existing table unchanged."""
    Run(rows.sparkSession, name).write({RAW_SUFFIX: rows})


def attach_tables(
    spark: SparkSession, database: str, location: str | None = None
) -> list[Run]:
    """Register all tables stored at `location` in `database` and return their runs.

    The database is created if it is not in the catalog, by default in the warehouse directory.
    Later loads into it are stored at the same location.
    """
    location_clause = (
        f"LOCATION {sql_string_literal(Folder(spark, location).uri)}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {validate_table_name(database)} {location_clause}"
    )
    db_folder = Folder(
        spark, table_folder(spark, f"{database}.any").uri.removesuffix("/any")
    )
    if location and db_folder.uri != Folder(spark, location).uri:
        raise ValueError(f"the database {database} already exists at {db_folder.uri}")
    valid_names = filter(_TABLE_NAME_PATTERN.fullmatch, db_folder.names())
    run_names = [
        name for name in valid_names if db_folder.has(f"{name}/{_JOURNAL_DIR}")
    ]
    return [Run(spark, f"{database}.{name}").reopen() for name in run_names]
