"""Schema evolution: tables and columns are added as successive loads require them."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    explode,
    expr,
    lit,
    map_filter,
    map_keys,
    right,
    when,
)
from pyspark.sql.types import StructType

from tagmill.functions.strings import ascii_lower, to_sql_identifier
from tagmill.operators.ranking import top_n_per_key
from tagmill.session import run_concurrently
from tagmill.sinks.scratch import cached, materialize
from tagmill.sinks.tables import (
    RAW_SUFFIX,
    Run,
    validate_table_name,
    sql_string_literal,
    table_folder,
)

# Subject key of the overflow table, shared by all subjects without a dedicated table.
OVERFLOW_KEY = ""
# Limit on tables and on total columns. Larger loads are rejected, as no catalog could handle them.
MAX_NAMES = 1_000_000

_LAYOUT_SCHEMA = pa.schema(
    {
        "subject": pa.string(),
        "name": pa.string(),
        "columns": pa.map_(pa.string(), pa.string()),
        "loads": pa.list_(pa.string()),
    }
)
_MAX_NAME_LENGTH = 80


@dataclass
class TableLayout:
    """A table's name, its path-to-column mapping, and the loads that wrote to it."""

    name: str
    columns: dict[str, str] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)

    def values(self) -> Column:
        """Rebuild a row's original path-to-text map from the table's columns."""
        map_args = ", ".join(
            f"'{path}', `{column}`" for path, column in self.columns.items()
        )
        values_by_path = expr(f"map_concat(map({map_args}), other_values)")
        return map_filter(values_by_path, lambda _, value: value.isNotNull())


def _truncate_name(column: str) -> Column:
    return right(to_sql_identifier(column), lit(_MAX_NAME_LENGTH))


def _reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    """Return `base_name`, suffixed if already in use, and add it to `used_names` in lower case."""
    candidates = (
        base_name if suffix == 1 else f"{base_name}__{suffix}" for suffix in count(1)
    )
    name = next(name for name in candidates if name.lower() not in used_names)
    used_names.add(name.lower())
    return name


def _collect_names(names_df: DataFrame) -> list[Row]:
    rows = names_df.take(MAX_NAMES + 1)
    if len(rows) > MAX_NAMES:
        raise ValueError(
            f"over {MAX_NAMES} tables or columns; set max_tables and max_columns"
        )
    return rows


@dataclass(frozen=True)
class EvolvingTables:
    """One table `<base>__<subject>` per subject, with a string column per XML path.

    Input rows have a `subject`, a path-to-text map `values`, and key columns. Table and column
    names never change once assigned, and are recorded in `<base>_layout`.

    By default, every subject gets a table and every path gets a column. If limits are set, paths
    beyond the `max_columns` most frequent stay in the `other_values` map, and subjects beyond the
    `max_tables` most frequent share the overflow table `<base>_others`.
    """

    spark: SparkSession
    base: str
    max_tables: int | None = None
    max_columns: int | None = None

    def layout(self) -> dict[str, TableLayout]:
        """Return the current table layouts, keyed by subject."""
        layout_run = Run(self.spark, f"{self.base}_layout")
        rows = (
            layout_run.read(RAW_SUFFIX).collect() if layout_run.has(RAW_SUFFIX) else []
        )
        return {subject: TableLayout(*fields) for subject, *fields in rows}

    def _save(self, layout: dict[str, TableLayout]) -> None:
        entries = [
            {"subject": subject, **vars(table)} for subject, table in layout.items()
        ]
        layout_df = self.spark.createDataFrame(
            pa.Table.from_pylist(entries, _LAYOUT_SCHEMA)
        )
        Run(self.spark, f"{self.base}_layout").write({RAW_SUFFIX: layout_df})

    def _add_tables(self, layout: dict[str, TableLayout], rows: DataFrame) -> list[str]:
        """Assign table names to new subjects and return the subjects to write."""
        subject_counts = rows.groupBy("subject").count()
        if self.max_tables is not None:
            has_table = col("subject").isin(list(layout))
            ranked_subjects = subject_counts.orderBy(
                has_table.desc(), desc("count"), "subject"
            )
            subject_counts = ranked_subjects.limit(
                max(self.max_tables, len(layout)) + 1
            )
        names_df = subject_counts.select(
            -col("count"), "subject", ascii_lower(_truncate_name("subject"))
        )
        subjects_to_write = set()
        used_names = {table.name.lower() for table in layout.values()}
        for _, subject, name in sorted(_collect_names(names_df)):
            if subject not in layout and (
                self.max_tables is None or len(layout) < self.max_tables
            ):
                layout[subject] = TableLayout(
                    _reserve_unique_name(f"{self.base}__{name}", used_names)
                )
            subjects_to_write.add(subject if subject in layout else OVERFLOW_KEY)
        if OVERFLOW_KEY in subjects_to_write:
            layout.setdefault(OVERFLOW_KEY, TableLayout(f"{self.base}_others"))
        return sorted(subjects_to_write)

    def _add_columns(self, layout: dict[str, TableLayout], rows: DataFrame) -> None:
        """Assign column names to new paths, most frequent first."""
        path_counts = (
            rows.filter(col("subject").isin(list(layout)))
            .select("subject", explode(map_keys("values")).alias("path"))
            .groupBy("subject", "path")
            .count()
        )
        if self.max_columns is not None:
            path_counts = top_n_per_key(
                path_counts,
                ["subject"],
                [desc("count"), "path"],
                self.max_columns,
                "rank",
            )
        names_df = path_counts.select(
            -col("count"), "subject", "path", _truncate_name("path")
        )
        used_names = defaultdict(
            lambda: {*map(str.lower, rows.columns), "other_values", "load_name"}
        )
        for subject, table in layout.items():
            used_names[subject].update(map(str.lower, table.columns.values()))
        for _, subject, path, name in sorted(_collect_names(names_df)):
            columns = layout[subject].columns
            is_below_limit = self.max_columns is None or len(columns) < self.max_columns
            if path not in columns and is_below_limit:
                columns[path] = _reserve_unique_name(name, used_names[subject])

    def _replace_load(self, name: str, rows: DataFrame, load_name: str) -> None:
        """Overwrite the `load_name` partition, creating the table or adding columns as needed."""
        schema = rows.schema.toNullable()
        if not self.spark.catalog.tableExists(name):
            folder = table_folder(self.spark, name)
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
                f" PARTITIONED BY (load_name string) LOCATION {sql_string_literal(folder.uri)}"
            )
            if folder.has(""):
                self.spark.catalog.recoverPartitions(name)
        existing_columns = set(self.spark.table(name).columns)
        if new_columns := [
            column for column in schema if column.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_columns).toDDL()})"
            )
        self.spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (load_name = '{validate_table_name(load_name)}')"
            " BY NAME SELECT * FROM {rows}",
            rows=rows,
        )

    def keep(self, suffix: str, rows: DataFrame, load_name: str) -> DataFrame:
        """Overwrite a load's partition of the auxiliary table `<base><suffix>`; return the table."""
        self._replace_load(self.base + suffix, rows, load_name)
        return self.spark.table(self.base + suffix)

    def _write(self, table: TableLayout, rows: DataFrame, load_name: str) -> None:
        quoted_paths = ", ".join(f"'{path}'" for path in table.columns) or "''"
        wide_df = rows.selectExpr(
            "* EXCEPT (values, table_no)",
            f"map_filter(values, (path, _) -> path NOT IN ({quoted_paths})) AS other_values",
            *[
                f"values['{path}'] AS `{column}`"
                for path, column in table.columns.items()
            ],
        )
        self._replace_load(table.name, wide_df, load_name)

    def load(self, rows: DataFrame, load_name: str) -> None:
        """Overwrite the `load_name` partition of each target table, and clear it in all others."""
        layout = self.layout()
        with cached(rows):
            subjects = self._add_tables(layout, rows)
            self._add_columns(layout, rows)
            # Partition by target table once to avoid a full scan for every table.
            subject = when(col("subject").isin(subjects), col("subject")).otherwise(
                OVERFLOW_KEY
            )
            table_no = array_position(lit(list(layout)).cast("array<string>"), subject)
            routed_df = rows.withColumn("table_no", table_no).hint(
                "rebalance", "table_no"
            )
            partitioned_df = materialize(routed_df, "by-table", "table_no")
        for subject in subjects:
            layout[subject].loads = sorted({*layout[subject].loads, load_name})
        self._save(layout)
        write_jobs = [
            partial(
                self._write,
                table,
                partitioned_df.filter(f"table_no = {table_no}"),
                load_name,
            )
            for table_no, table in enumerate(layout.values(), 1)
            if load_name in table.loads
        ]
        run_concurrently(self.spark, write_jobs)
