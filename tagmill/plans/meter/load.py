"""Load meter files through raw and flat tables into a staging table of measures.

Each file is validated while it is still a single row, which avoids joining or shuffling records.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, posexplode, size, transform

from tagmill.functions.arrays import array_sum
from tagmill.functions.casts import to_number
from tagmill.plans.landing import Landing, LoadResult
from tagmill.plans.meter.layers import flat_layer, stage_layer
from tagmill.plans.meter.measures import (
    VALIDATION_FIELDS,
    MEASURE_UPPER_BOUND,
    MEASURE_COLUMNS,
    date_cast_error,
    staging_cast_error,
)
from tagmill.plans.meter.sets import (
    CHANNEL_ID,
    DECLARED_COUNT,
    HEADER_FIELDS,
    SET_POSITION_COLUMNS,
    STATUSES,
    VALUES,
    channel_fields,
    each_set,
    explode_sets,
)
from tagmill.sinks.scratch import materialize
from tagmill.sinks.tables import FLAT_SUFFIX, RAW_SUFFIX, STAGE_SUFFIX, Run
from tagmill.sources.documents import open_files
from tagmill.sources.exports import SPLIT_BYTES, ExportResult, read_exports
from tagmill.sources.feeds import METER
from tagmill.sources.folder import ALL_FILES_PATTERN, read_folder

PREVIEW_SIZE = 10

# The suffixes of the tables that `load_linked_tables` writes.
CHANNELS_SUFFIX = "_channels"
SETS_SUFFIX = "_sets"
READINGS_SUFFIX = "_readings"


def write_flat_layer(
    run: Run, source: DataFrame | str, with_subtrees: bool = False
) -> None:
    """Write a run's raw and flat tables, skipping layers the current attempt already completed.

    The flat table is built with `lean=True` unless `with_subtrees` is set. In that case it is always
    rebuilt from the raw table, because an interrupted attempt may have used `lean=True`.
    """
    if run.finished(RAW_SUFFIX):
        raw = run.read(RAW_SUFFIX)
    else:
        raw = Landing(
            METER,
            open_files(run.spark, source),
            refusals=[staging_cast_error(col("channels"))],
            fields={"channels": METER.each_record(**VALIDATION_FIELDS)},
        ).write(run)
    if with_subtrees or not run.finished(FLAT_SUFFIX):
        run.write({FLAT_SUFFIX: flat_layer(raw, not with_subtrees)})


def load_meters(
    spark: SparkSession,
    source: DataFrame | str,
    base: str,
    run_time: datetime | None = None,
    *,
    resume: bool = False,
    with_subtrees: bool = False,
    below: float | None = MEASURE_UPPER_BOUND,
) -> LoadResult:
    """Write a run's staging table, then drop its raw and flat tables.

    `source` is a delivery table, a folder or a file. If a file is invalid or has a cast error, the
    entire file goes to the rejected table. An existing run with the same timestamp is overwritten;
    its staging table stays readable until it is replaced. `resume` instead continues the run's
    latest attempt after its last completed layer, in this or any later session. See
    `stage_layer` for the other options.
    """
    run = Run.stamped(spark, base, run_time)
    if resume:
        run.reopen()
    if not run.finished(STAGE_SUFFIX):
        write_flat_layer(run, source, with_subtrees)
        run.write(
            {STAGE_SUFFIX: stage_layer(run.read(FLAT_SUFFIX), with_subtrees, below)}
        )
    run.drop(RAW_SUFFIX, FLAT_SUFFIX)
    return LoadResult(
        run, run.read(STAGE_SUFFIX).select(*MEASURE_COLUMNS), PREVIEW_SIZE
    )


def load_meter_folder(
    spark: SparkSession,
    folder: str,
    pattern: str,
    base: str = "meters",
    run_time: datetime | None = None,
    *,
    with_subtrees: bool = False,
    below: float | None = MEASURE_UPPER_BOUND,
) -> LoadResult:
    """Run `load_meters` on the files in a shared folder that match a name or pattern."""
    files = read_folder(spark, folder, pattern)
    return load_meters(
        spark, files, base, run_time, with_subtrees=with_subtrees, below=below
    )


def load_channel_table(files: DataFrame, run: Run, lean: bool = False) -> DataFrame:
    """Write a run's raw and flat tables, and return the flat table; see `flat_layer`.

    This layer only casts channel dates, so a well-formed file is rejected only for an invalid date.
    """
    rejection_reasons = [date_cast_error(col("channels"))]
    fields = {"channels": METER.each_record(**HEADER_FIELDS)}
    raw = Landing(METER, files, rejection_reasons, fields=fields).write(run)
    run.write({FLAT_SUFFIX: flat_layer(raw, lean)})
    return run.read(FLAT_SUFFIX)


def load_linked_tables(files: DataFrame, run: Run) -> DataFrame:
    """Write the channels, sets and readings tables, and return the readings table.

    The join keys are `file_id` and the position columns. No rows are filtered out, so a parent
    without children still appears in its own table.
    """
    fields = channel_fields(
        declared_count=DECLARED_COUNT, values=VALUES, statuses=STATUSES
    )
    # Materialize to disk so that each table's scan gets column pruning and bounded split sizes.
    channels = materialize(METER.records(files, **fields), "channels")
    sets = explode_sets(channels)
    readings = sets.select(
        "*", posexplode("values").alias("reading_pos", "reading_value")
    )
    run.write(
        {
            CHANNELS_SUFFIX: channels.drop("sets"),
            SETS_SUFFIX: sets.select(
                *SET_POSITION_COLUMNS, "declared_count", "period.*", "reading_count"
            ),
            READINGS_SUFFIX: readings.selectExpr(
                *SET_POSITION_COLUMNS,
                "reading_pos",
                CHANNEL_ID,
                "reading_value",
                "statuses[reading_pos] AS status_ref",
            ),
        }
    )
    return run.read(READINGS_SUFFIX)


def load_exports(
    spark: SparkSession,
    folder: str,
    pattern: str = ALL_FILES_PATTERN,
    piece_bytes: int = SPLIT_BYTES,
) -> ExportResult:
    """Read bulk exports of any size and return the count and sum of readings per channel record."""
    fields = {CHANNEL_ID: HEADER_FIELDS[CHANNEL_ID], "sets": each_set(values=VALUES)}
    export = read_exports(spark, folder, METER, fields, pattern, piece_bytes)
    values = flatten("sets.values")
    channels = export.records.select(
        "file_path",
        "record_pos",
        CHANNEL_ID,
        size(values).cast("long").alias("reading_count"),
        array_sum(transform(values, to_number)).alias("value_sum"),
    )
    return export._replace(records=channels)
