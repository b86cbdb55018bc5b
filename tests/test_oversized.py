"""Tests that records exceeding the VARIANT depth or size limits still load correctly."""

import pytest
from pyspark.sql.functions import isnull, length, lit

from tagmill.functions import trees
from tagmill.operators.records import tree_json
from tagmill.plans.catalog.load import load_catalog, load_descriptions, project_books
from tagmill.plans.intake.incremental import IncrementalLoad
from tagmill.plans.intake.routing import route_folder
from tagmill.plans.meter import landed
from tagmill.plans.meter.layers import summarize_subtrees
from tagmill.plans.meter.load import load_channel_table, load_meters
from tagmill.plans.meter.recovery import recover_dropped_readings
from tagmill.plans.portfolio.load import load_portfolios
from tagmill.queries.catalog import BOOK_COLUMNS
from tagmill.sinks.tables import RAW_SUFFIX, STAGE_SUFFIX, Run
from tests.brute_force import meter
from tests.brute_force.documents import as_json, parse
from tests.helpers import assert_rows_equal, deliveries, collect_rows, write_files
from tests.odd_data import write_tables
from tests.samples import book, catalog, channel, channels, interval_set

DEEP_XML = "<s>" * 1500 + "x" + "</s>" * 1500
DEEP_JSON = '{"s":' * 1500 + '"x"' + "}" * 1500
BOOKS = catalog(book("plain"), book("deep", title="Tide", note=DEEP_XML))
CHANNEL = channel("1:1", interval_set(1, 0.5, 7), interval_set(2, 1.5))


def test_deeply_nested_book_is_stored_intact_and_projected(spark, database):
    files_df = deliveries(spark, BOOKS)
    load = load_catalog(spark, files_df, f"{database}.books")
    for df in (load.rows, project_books(files_df, BOOK_COLUMNS)):
        assert_rows_equal(
            df.select("book_id", "title"), [("plain", None), ("deep", "Tide")]
        )
    expected_raw = [
        ('{"@id":"plain"}',),
        (f'{{"@id":"deep","note":{DEEP_JSON},"title":"Tide"}}',),
    ]
    assert_rows_equal(
        load.run.read(RAW_SUFFIX).select(tree_json("CATALOG_BOOK")), expected_raw
    )
    assert_rows_equal(load.rejected(), [])


def test_text_exceeding_variant_size_limit_is_not_truncated(spark, database, tmp_path):
    xml = catalog(
        book("1", author="A"), book("2", author="B", description="x" * 20_000_001)
    )
    load = load_descriptions(
        spark, write_files(tmp_path, {"a": xml}), "*", f"{database}.books"
    )
    assert load.run.read(RAW_SUFFIX).filter("CATALOG_BOOK IS NULL").count() == 1
    lengths_df = load.rows.select("author", length("description"))
    assert_rows_equal(lengths_df, [("A", None), ("B", 20_000_001)])


def test_deeply_nested_stock_fields_are_cast(spark, database):
    xml = f'<portfolio><stock exchange="x"><price>1.5</price>{DEEP_XML}</stock></portfolio>'
    load = load_portfolios(spark, deliveries(spark, xml), f"{database}.stocks")
    assert_rows_equal(load.rows, [("x", None, 1.5)])


def test_deeply_nested_records_are_routed_and_loaded_incrementally(
    spark, database, tmp_path
):
    folder = write_files(tmp_path / "inbox", {"catalog/a": BOOKS})
    routes_df = route_folder(Run(spark, f"{database}.routed"), folder)
    assert_rows_equal(routes_df, [("catalog/a", "catalog", 2, False)])
    load = IncrementalLoad(spark, str(tmp_path / "store"))
    load.run(folder)
    assert_rows_equal(load.report(), [("catalog/a", 1, "loaded", None, 2)])
    assert load.raw().filter(tree_json("element").contains(DEEP_JSON)).count() == 1


def test_deep_nesting_in_readings_does_not_change_results(spark, database):
    def load_results(xml):
        files_df = deliveries(spark, channels(xml, channel("2:1")))
        load = load_meters(spark, files_df, f"{database}.m", with_subtrees=True)
        sizes_df = summarize_subtrees(
            load_channel_table(files_df, Run(spark, f"{database}.c"))
        )
        return (
            load.rows,
            recover_dropped_readings(load.run.read(STAGE_SUFFIX)),
            sizes_df,
        )

    nested_xml = CHANNEL.replace("<Readings>", "<Readings>" + DEEP_XML, 1)
    for actual_df, expected_df in zip(load_results(nested_xml), load_results(CHANNEL)):
        assert_rows_equal(actual_df, collect_rows(expected_df))
        assert not actual_df.isEmpty()


def test_reads_deeply_nested_landed_json(spark, tmp_path):
    channel_json = as_json(parse(CHANNEL)[0].tree())
    rows = [
        (1, "t", f'{{"note":{DEEP_JSON},{channel_json[1:]}'),
        (2, "t", DEEP_JSON + "junk"),
    ]
    folder = write_tables(tmp_path, landed_channels=rows)
    raw_df = landed.read_landed(spark, f"{folder}/landed_channels.parquet")
    expected = [(1, "1:1", "array", None, None, None), (2, *[None] * 5)]
    assert_rows_equal(landed.extract_nested_paths(raw_df), expected)


def test_landed_jobs_return_same_rows_for_json_and_variant_input(
    spark, data_dir, database
):
    raw_df = spark.read.parquet(f"{data_dir}/landed_channels.parquet").selectExpr(
        "run_id",
        "CAST(NULL AS variant) AS CHANNELS_CHANNEL",
        "channels_channel AS CHANNELS_CHANNEL_json",
    )
    assert_rows_equal(
        landed.extract_nested_paths(raw_df), meter.landed_path_extract(data_dir)
    )
    assert_rows_equal(
        landed.explode_set_members(raw_df), meter.landed_set_members(data_dir)
    )
    load = landed.stage_landed(raw_df, Run(spark, f"{database}.m"), with_subtrees=False)
    assert_rows_equal(load.rows, meter.meter_stage_from_raw(data_dir))


@pytest.mark.parametrize(
    "text", ['{"a":"1"}] junk', '{"a":"1"},{"b":"2"}', '{"a":"1"},"x"]', ""]
)
def test_from_json_returns_null_unless_input_is_single_json_value(spark, text):
    assert_rows_equal(
        spark.range(1).select(isnull(trees.from_json(lit(text)))), [(True,)]
    )
