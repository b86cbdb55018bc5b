"""Loads a new feed through raw, flat and staging tables using only a declarative mapping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, flatten, struct

from tagmill.functions.casts import cast_error_message
from tagmill.functions.fields import Field, at_path, each_child, struct_of
from tagmill.operators.lateral import unnest
from tagmill.operators.project import Projection, cast_texts, text_fields
from tagmill.operators.records import read_trees, stored_columns
from tagmill.plans.landing import Landing, LoadResult
from tagmill.sinks.tables import FLAT_SUFFIX, RAW_SUFFIX, STAGE_SUFFIX, Run
from tagmill.sources.documents import open_files
from tagmill.sources.feeds import Feed

PREVIEW_SIZE = 10

_NESTED_ITEMS_COLUMN = "nested_items"
_RECORD_COLUMN = "RECORD"
# Column names that the load uses itself, in its output tables or intermediate DataFrames.
_RESERVED_COLUMNS = f"""file_id file_path sender_id arrived_at xml_text content verdict detail fault_offset
    files root salvage root_name reason records cast_failures layer_no record record_json
    {_NESTED_ITEMS_COLUMN}""".split()


@dataclass(frozen=True)
class NestingLevel:
    """A repeated element: its `path`, its `position` column name and the `columns` to extract.

    The path is relative to the parent level. If an intermediate element repeats, the first is used.
    """

    path: Sequence[str]
    position: str
    columns: Sequence[Projection] = ()


@dataclass(frozen=True)
class FeedMapping:
    """Defines how documents with a given `root` element are flattened into rows.

    `columns` are read from the root. The first entry in `levels` defines the records, and each
    later entry is nested in the previous one. `where` is a SQL predicate that filters staged rows.
    """

    root: str
    levels: Sequence[NestingLevel]
    columns: Sequence[Projection] = ()
    where: str | None = None

    def __post_init__(self) -> None:
        if not self.levels:
            raise ValueError("a mapping needs a level for its records")
        used_names = set(_RESERVED_COLUMNS)
        for name in self.staged_names():
            if (
                not (name.isidentifier() and name.isascii())
                or name.lower() in used_names
            ):
                raise ValueError(
                    f"the column name {name!r} is unsafe, reserved or used twice"
                )
            used_names.add(name.lower())

    @classmethod
    def from_dict(cls, data: Mapping) -> FeedMapping:
        """Build a mapping from nested dicts, such as parsed JSON, keyed by the field names."""

        def parse_columns(spec: Mapping) -> dict:
            return {
                **spec,
                "columns": [Projection(**column) for column in spec.get("columns", ())],
            }

        levels = [NestingLevel(**parse_columns(level)) for level in data["levels"]]
        return cls(**{**parse_columns(data), "levels": levels})

    def staged_names(self) -> list[str]:
        """Return the position column names, then the mapped column names, outermost level first."""
        columns = [
            column.name for level in (self, *self.levels) for column in level.columns
        ]
        return [*(level.position for level in self.levels), *columns]


def _build_fields(
    columns: Sequence[Projection], nested_levels: Sequence[NestingLevel]
) -> dict[str, Field]:
    """Build the fields that extract `columns` as text and `nested_levels` as nested arrays."""
    fields = text_fields(columns)
    if nested_levels:
        level, *remaining_levels = nested_levels
        # A struct cannot be empty, so a level without columns gets a placeholder field.
        child_fields = _build_fields(level.columns, remaining_levels) or text_fields(
            [Projection(_NESTED_ITEMS_COLUMN, [])]
        )
        fields[_NESTED_ITEMS_COLUMN] = at_path(
            level.path[:-1], each_child(level.path[-1], struct_of(**child_fields))
        )
    return fields


def _cast_error_messages(mapping: FeedMapping) -> list[Column]:
    """Return one error message expression per typed column, for its first failed cast in a file."""
    errors, rows = [], array(
        struct(*(column.name for column in mapping.columns), _NESTED_ITEMS_COLUMN)
    )
    for level in (mapping, *mapping.levels):
        typed_columns = [
            column
            for column in level.columns
            if column.data_type not in ("string", "variant")
        ]
        errors += [
            cast_error_message(rows[column.name], column.data_type)
            for column in typed_columns
        ]
        rows = flatten(array_compact(rows[_NESTED_ITEMS_COLUMN]))
    return errors


def _cast_columns(df: DataFrame, columns: Sequence[Projection]) -> DataFrame:
    return cast_texts(df, columns).drop("cast_failures")


def _build_flat_layer(raw: DataFrame, mapping: FeedMapping) -> DataFrame:
    record_level, *nested_levels = mapping.levels
    fields = _build_fields(record_level.columns, nested_levels)
    extracted = read_trees(raw, _RECORD_COLUMN, **fields) if fields else raw
    return _cast_columns(
        extracted.drop(*stored_columns(_RECORD_COLUMN)),
        [*mapping.columns, *record_level.columns],
    )


def _stage_layer(rows: DataFrame, mapping: FeedMapping) -> DataFrame:
    for level in mapping.levels[1:]:
        rows = _cast_columns(
            unnest(rows, _NESTED_ITEMS_COLUMN, level.position, outer=True),
            level.columns,
        )
    staged = rows.select("file_id", "file_path", *mapping.staged_names())
    return staged.filter(mapping.where or "true")


def load_mapped(
    spark: SparkSession,
    source: DataFrame | str,
    base: str,
    run_time: datetime | None = None,
    *,
    mapping: FeedMapping,
    resume: bool = False,
) -> LoadResult:
    """Write a run's staging table, then drop its intermediate raw and flat tables.

    The raw table holds each full record with its document-level values, and the flat table has one
    typed row per record. The staging table has one row per innermost item; an element with an empty
    list keeps one row, with nulls for all deeper levels. If a file is invalid or any mapped value
    fails to cast, the whole file goes to the rejected table. `resume` continues an interrupted run.
    """
    run = Run.stamped(spark, base, run_time)
    if resume:
        run.reopen()
    if not run.finished(STAGE_SUFFIX):
        if not run.finished(RAW_SUFFIX):
            (*parent_path, record_tag), position = (
                mapping.levels[0].path,
                mapping.levels[0].position,
            )
            feed = Feed(
                base,
                mapping.root,
                record_tag,
                position,
                _RECORD_COLUMN,
                under=tuple(parent_path),
            )
            root_columns = [column.name for column in mapping.columns]
            files = open_files(spark, source)
            fields = _build_fields(mapping.columns, mapping.levels)
            Landing(
                feed, files, _cast_error_messages(mapping), root_columns, fields
            ).write(run)
        if not run.finished(FLAT_SUFFIX):
            run.write({FLAT_SUFFIX: _build_flat_layer(run.read(RAW_SUFFIX), mapping)})
        run.write({STAGE_SUFFIX: _stage_layer(run.read(FLAT_SUFFIX), mapping)})
    run.drop(RAW_SUFFIX, FLAT_SUFFIX)
    return LoadResult(run, run.read(STAGE_SUFFIX).drop("file_path"), PREVIEW_SIZE)
