"""Tests for reading with Spark's built-in XML parser."""

import re

import pytest

from tagmill.plans.catalog.load import scan_books
from tagmill.queries.portfolio import portfolio_declared_flatten
from tagmill.session import setting
from tagmill.sources.builtin import read_elements
from tests.brute_force import catalog, portfolio
from tests.brute_force.documents import valid_files
from tests.helpers import (
    assert_rows_equal,
    run_with_schema_check,
    get_physical_plan,
    write_files,
)


def test_declared_flatten_matches_reference(spark, data_dir):
    result_df = run_with_schema_check(portfolio_declared_flatten, spark, data_dir)
    assert_rows_equal(result_df, portfolio.portfolio_declared_flatten(data_dir))


def test_scan_books_matches_reference(spark, data_dir, tmp_path):
    # Strip the XML declaration: files are written as UTF-8 regardless of the declared encoding.
    files = valid_files(data_dir, "catalog")
    texts = {
        f"{file.id}.xml": re.sub(r"^<\?xml\s.*?\?>", "", file.text) for file in files
    }
    books_df = scan_books(spark, write_files(tmp_path, texts))
    assert_rows_equal(books_df.drop("file_name"), catalog.catalog_load(data_dir))


def test_scan_reads_only_root_children_and_is_case_sensitive(spark, tmp_path):
    text = "<catalog><book><title>a</title><Title>X</Title></book><old><book/></old></catalog>"
    assert_rows_equal(
        scan_books(spark, write_files(tmp_path, {"a.xml": text})).select("title"),
        [("a",)],
    )


def test_inferred_schema_keeps_values_unchanged(spark, tmp_path):
    files = {
        "a.xml": '<r><item id="007"><p u="x">1.50</p></item></r>',
        "b.txt": "<r><item/></r>",
    }
    items_df = read_elements(spark, f"{write_files(tmp_path, files)}/*.xml", "item")
    expected = [("a.xml", '{"@id":"007","p":{"#text":"1.50","@u":"x"}}')]
    assert_rows_equal(items_df.selectExpr("file_name", "to_json(item)"), expected)


# Synthetic malformed documents.
@pytest.mark.parametrize(
    "text", ["<catalog><book><title></book></catalog>", "<catalog><book/>"]
)
def test_scan_fails_on_malformed_or_truncated_file(spark, tmp_path, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        scan_books(spark, write_files(tmp_path, {"a.xml": text}))


def test_declared_flatten_does_not_shuffle_raw_xml(spark, supplied_dir):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "128"):
        post_shuffle, pre_shuffle = get_physical_plan(
            portfolio_declared_flatten(spark, supplied_dir)
        ).split("Exchange")
    assert "xml_text" not in post_shuffle and "from_xml" in pre_shuffle
