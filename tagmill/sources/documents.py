"""Parses XML documents from a delivery table or folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline

from tagmill.functions.fields import Field, struct_of
from tagmill.functions.parsing import parse_xml
from tagmill.session import use_small_batches
from tagmill.sources.deliveries import read_deliveries
from tagmill.sources.folder import resolve_filesystem, read_folder

FILE_KEY = ("file_id", "file_path")
IS_VALID = "verdict IS NULL"
IS_INVALID = "verdict IS NOT NULL"

_PARSE_STATUS_COLUMNS = ("verdict", "detail", "fault_offset")


def open_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load files from a `.parquet` delivery table, a folder or a single XML file.

    A DataFrame is assumed to contain files already and is returned unchanged.
    """
    if isinstance(source, DataFrame):
        return source
    if source.rstrip("/").endswith(".parquet"):
        return read_deliveries(spark, source)
    filesystem, path = resolve_filesystem(spark, source)
    file_type = filesystem.get_file_info(path).type
    if file_type == fs.FileType.NotFound:
        raise FileNotFoundError(source)
    if file_type == fs.FileType.Directory:
        return read_folder(spark, source)
    folder, separator, file_name = source.rpartition("/")
    return read_folder(spark, folder + separator or ".", file_name)


def document_column(files_df: DataFrame) -> str:
    """Return the document column's name: `xml_text` (decoded text) or `content` (raw bytes)."""
    return "xml_text" if "xml_text" in files_df.columns else "content"


def parse_files(
    files_df: DataFrame, root: str | None = None, salvage: bool = False, **fields: Field
) -> DataFrame:
    """Parse each file, adding `verdict`, `detail`, `fault_offset`, `root_name` and root `fields`.

    See `parse_xml` for the columns, and `use_small_batches` for how worker memory is bounded.
    """
    use_small_batches(files_df.sparkSession)
    parsed_col = parse_xml(
        col(document_column(files_df)), struct_of(**fields), root, salvage
    )
    # Wrap the call in a generator so the optimizer does not duplicate it in downstream filters.
    return files_df.select("*", inline(array(parsed_col))).selectExpr(
        "* EXCEPT (value)", "value.*"
    )


def good(parsed_df: DataFrame) -> DataFrame:
    """Return the valid files, without the document and parse status columns."""
    return parsed_df.filter(IS_VALID).drop(
        "xml_text", "content", *_PARSE_STATUS_COLUMNS
    )


def error_reason() -> Column:
    """Return a parsed file's error message, or null if the file is valid."""
    return expr("verdict || ': ' || detail")
