"""Tests for the tables that layered loads produce after a run, a rerun and a failure."""

from datetime import datetime

import pytest
from pyspark.sql.functions import concat, lit, raise_error, to_json

from tagmill.__main__ import main
from tagmill.plans.catalog.load import load_catalog, load_atomic_batches
from tagmill.plans.meter import landed
from tagmill.plans.meter import load as meter_load
from tagmill.plans.meter.load import load_channel_table, load_linked_tables, load_meters
from tagmill.plans.meter.measures import select_low_values
from tagmill.plans.portfolio.load import load_portfolios
from tagmill.sinks.tables import (
    FLAT_SUFFIX,
    RAW_SUFFIX,
    STAGE_SUFFIX,
    Run,
    publish_table,
)
from tests.brute_force.documents import as_json, parse
from tests.helpers import (
    assert_rows_equal,
    deliveries,
    get_physical_plan,
    table_names,
    write_files,
)
from tests.odd_data import write_tables
from tests.samples import book, catalog, channel, channels, interval_set

RUN_TIME = datetime(2024, 11, 4, 18, 5, 9)
RUN_TIMESTAMP = "11042024_18_05_09"
NOV = {day: datetime(2024, 11, day) for day in range(1, 10)}
METERS = channels(
    channel("007:1", interval_set(1, 0.5, 0.5, 2), interval_set(2, 3, status="1"))
)
MEASURES = [("East", "007:1", 0.5, NOV[1], NOV[2])] * 2 + [
    ("East", "007:1", 1.0, NOV[2], NOV[3])
]


def inject_failure(df):
    return df.filter(raise_error(concat(lit("stopped at "), "file_id")).isNull())


def test_catalog_load_keeps_raw_and_flat_tables(spark, database):
    xml = catalog(book("007", author="O'Hara, A.", title=" Two  words ", shelf="1.50"))
    load = load_catalog(
        spark, deliveries(spark, xml, xml[:-3]), f"{database}.books", RUN_TIME
    )

    suffixes = ("", "_flat", "_rejected")
    assert table_names(spark, database) == {
        f"books_{RUN_TIMESTAMP}{suffix}" for suffix in suffixes
    }
    assert_rows_equal(load.rows, [("007", "O'Hara, A.", "Two  words", None)])
    paths = "CATALOG_BOOK:['@id']::string, CATALOG_BOOK:shelf::string"
    assert_rows_equal(
        spark.sql(f"SELECT {paths} FROM {load.run.name}"), [("007", "1.50")]
    )
    [rejected_row] = load.rejected().collect()
    assert (rejected_row.file_id, rejected_row.xml_text) == (1, xml[:-3])
    assert rejected_row.reason.startswith("malformed")


def test_empty_rerun_overwrites_only_its_own_tables(spark, database):
    base_name = f"{database}.books"
    files_df = deliveries(
        spark, catalog(*[book(str(book_id)) for book_id in range(20)])
    )
    earlier_load = load_catalog(spark, files_df, base_name, datetime(2024, 1, 1))
    load_catalog(spark, files_df, base_name, RUN_TIME)
    rerun = load_catalog(spark, deliveries(spark, catalog()), base_name, RUN_TIME)

    assert (
        rerun.run.read(RAW_SUFFIX).count(),
        rerun.run.read(FLAT_SUFFIX).count(),
    ) == (0, 0)
    assert (earlier_load.rows.count(), earlier_load.preview().count()) == (20, 12)


@pytest.mark.parametrize(
    "base", ["", "1st", "a b", "a;DROP TABLE b", "a.b.c", "`a`", "é", "a\n"]
)
def test_rejects_unsafe_base_names(spark, base):
    with pytest.raises(ValueError, match="safe table name"):
        Run.stamped(spark, base)


def test_failed_write_preserves_previous_table(spark, database):
    table_name = f"{database}.t"
    df = deliveries(spark, "a", "b").select("file_id")
    publish_table(table_name, df)
    with pytest.raises(Exception, match="stopped at"):
        publish_table(table_name, inject_failure(df))
    assert_rows_equal(spark.table(table_name), [(0,), (1,)])


def test_publish_replaces_table_even_when_schema_changes(spark, database):
    for query, row in [
        ("SELECT 1 AS a", (1,)),
        ("SELECT 2 AS a", (2,)),
        ("SELECT 'x' b", ("x",)),
    ]:
        publish_table(f"{database}.t", spark.sql(query))
        assert_rows_equal(spark.table(f"{database}.t"), [row])


def test_portfolio_load_from_folder(spark, database, tmp_path):
    valid_xml = """<?xml:stylesheet href="x"?><portfolio xmlns:dt="urn:example">
        <stock exchange="north"><name>acme</name><price dt:dt="number">20.313</price></stock>
        <stock><price>1.50</price></stock></portfolio>"""
    folder = write_files(
        tmp_path, {"a.xml": valid_xml, "b.xml": valid_xml.replace("1.50", "n/a")}
    )
    load = load_portfolios(spark, folder, f"{database}.stocks")

    assert_rows_equal(load.rows, [("north", "acme", 20.313), (None, None, 1.5)])
    raw_df = load.run.read(RAW_SUFFIX).selectExpr(
        "PORTFOLIO_NAMESPACE", "to_json(PORTFOLIO_STOCK:price)"
    )
    prices = ['{"#text":"20.313","@dt:dt":"number"}', '"1.50"']
    assert_rows_equal(raw_df, [("urn:example", price) for price in prices])
    assert_rows_equal(load.rejected().select("file_path"), [("b.xml",)])


def test_single_file_meter_load_drops_intermediate_tables(spark, database, tmp_path):
    folder = write_files(
        tmp_path, {"a.xml": '<?sml version="1.0"?>' + METERS, "b.xml": METERS}
    )
    load = load_meters(spark, f"{folder}/a.xml", f"{database}.m", RUN_TIME)

    assert table_names(spark, database) == {
        f"m_{RUN_TIMESTAMP}_stage",
        f"m_{RUN_TIMESTAMP}_rejected",
    }
    assert_rows_equal(load.rows, MEASURES)
    dates_df = load.run.read(STAGE_SUFFIX).select(
        "reading_startdate", "reading_enddate"
    )
    assert_rows_equal(dates_df, [(NOV[1], NOV[9])] * 3)


def test_measures_use_actual_readings_and_period_instead_of_header(spark, database):
    # Each interval set declares 96 readings but contains 99, mostly duplicate values.
    values = [0.07, 0.17, 1.17] * 33
    xml = channels(
        *[channel(f"0{day}:1", interval_set(day, *values)) for day in (1, 2)]
    )
    load = load_meters(spark, deliveries(spark, xml), f"{database}.m")

    expected = [
        ("East", f"0{d}:1", value, NOV[d], NOV[d + 1])
        for d in (1, 2)
        for value in values
    ]
    assert_rows_equal(load.rows, expected)
    assert load.preview().count() == 10


def test_missing_input_path_raises(spark, database, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_meters(spark, str(tmp_path / "nothing.xml"), f"{database}.m")


@pytest.mark.parametrize("layer", ["flat_layer", "stage_layer"])
def test_meter_load_resumes_after_layer_failure(spark, database, monkeypatch, layer):
    base_name = f"{database}.m"
    build_layer = getattr(meter_load, layer)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped at"):
        patch.setattr(
            meter_load, layer, lambda *args: inject_failure(build_layer(*args))
        )
        load_meters(spark, deliveries(spark, METERS), base_name, RUN_TIME)
    run = Run.stamped(spark, base_name, RUN_TIME)
    assert (run.has(RAW_SUFFIX), run.has(FLAT_SUFFIX), run.has(STAGE_SUFFIX)) == (
        True,
        layer == "stage_layer",
        False,
    )

    for _ in range(2):
        resumed_load = load_meters(
            spark, "the files are gone", base_name, RUN_TIME, resume=True
        )
        assert_rows_equal(resumed_load.rows, MEASURES)
        assert table_names(spark, database) == {
            f"m_{RUN_TIMESTAMP}_stage",
            f"m_{RUN_TIMESTAMP}_rejected",
        }

    assert (
        load_meters(
            spark, deliveries(spark, channels()), base_name, RUN_TIME
        ).rows.count()
        == 0
    )


def test_failed_rerun_preserves_staging_table_and_can_resume(
    spark, database, monkeypatch
):
    base_name = f"{database}.m"
    stage_table = f"{database}.m_{RUN_TIMESTAMP}_stage"
    load_meters(spark, deliveries(spark, METERS), base_name, RUN_TIME)
    with pytest.raises(FileNotFoundError):
        load_meters(spark, "mistyped.xml", base_name, RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped at"):
        patch.setattr(
            meter_load, "stage_layer", lambda flat_df, *_: inject_failure(flat_df)
        )
        load_meters(spark, deliveries(spark, METERS, METERS), base_name, RUN_TIME)
    assert spark.table(stage_table).count() == len(MEASURES)

    load_meters(spark, "the files are gone", base_name, RUN_TIME, resume=True)
    assert spark.table(stage_table).count() == 2 * len(MEASURES)


def test_folder_and_cli_loads_can_stage_subtrees(spark, database, tmp_path):
    folder = write_files(tmp_path, {"a.xml": METERS})
    meter_load.load_meter_folder(
        spark, folder, "*", f"{database}.a", RUN_TIME, with_subtrees=True
    )
    main(
        [
            "load",
            "meter",
            folder,
            f"{database}.b",
            "--with-subtrees",
            f"--run-time={RUN_TIME}",
        ]
    )

    sets = parse(METERS)[0].tree()["Channel"]["ContiguousIntervalSets"]
    expected = [
        (as_json(sets), as_json(sets["ContiguousIntervalSet"][n])) for n in (0, 0, 1)
    ]
    subtree_exprs = "to_json(contig_interval_sets), to_json(contig_interval_set)"
    for base_name in "ab":
        assert_rows_equal(
            spark.sql(
                f"SELECT {subtree_exprs} FROM {database}.{base_name}_{RUN_TIMESTAMP}_stage"
            ),
            expected,
        )


@pytest.mark.parametrize("options", [{}, {"lean": True}], ids=["whole", "lean"])
def test_flat_layer_contains_four_subtree_columns(spark, database, options):
    xml = channel("1:1", interval_set(1, "x"), interval_set(2, 1, 2))
    run = Run(spark, f"{database}.m")
    flat_df = load_channel_table(deliveries(spark, channels(xml)), run, **options)

    all_sets = parse(xml)[0].tree()["ContiguousIntervalSets"]
    parent_trees = [all_sets, None if options else all_sets]
    expected = [
        tuple(
            map(
                as_json,
                (
                    parent_tree,
                    set_tree,
                    set_tree["Readings"],
                    set_tree["Readings"]["Reading"],
                ),
            )
        )
        for parent_tree, set_tree in zip(
            parent_trees, all_sets["ContiguousIntervalSet"]
        )
    ]
    subtree_columns = (
        "contig_interval_sets",
        "contig_interval_set",
        "readings",
        "reading",
    )
    assert_rows_equal(flat_df.select(*map(to_json, subtree_columns)), expected)


def test_linked_tables_keep_parents_without_children(spark, database):
    run = Run(spark, f"{database}.m")
    xml = channels(channel("a"), channel("b", interval_set(1), interval_set(2, 9)))
    readings_df = load_linked_tables(deliveries(spark, xml), run)

    sets_df = run.read(meter_load.SETS_SUFFIX)
    joined_df = run.read(meter_load.CHANNELS_SUFFIX).join(
        sets_df, ["file_id", "channel_pos"], "left"
    )
    joined_df = joined_df.join(
        readings_df, ["file_id", "channel_pos", "set_pos"], "left"
    )
    expected = [(0, None, None), (1, 0, None), (1, 1, 9.0)]
    assert_rows_equal(
        joined_df.select("channel_pos", "set_pos", "reading_value"), expected
    )


def test_linked_tables_parse_once_and_prune_columns(spark, database, monkeypatch):
    plans, original_write = {}, Run.write

    def spy_write(run, layers):
        plans.update({layer: get_physical_plan(df) for layer, df in layers.items()})
        original_write(run, layers)

    monkeypatch.setattr(Run, "write", spy_write)
    assert (
        load_linked_tables(
            deliveries(spark, METERS), Run(spark, f"{database}.m")
        ).count()
        == 4
    )
    assert len(plans) == 3 and "sets#" not in plans[meter_load.CHANNELS_SUFFIX]
    for plan in plans.values():
        assert "FileScan parquet" in plan
        assert "InMemoryTableScan" not in plan and "Python" not in plan


def test_landed_runs_are_staged_with_subtrees(spark, database, tmp_path):
    documents = [
        channel("1:1", interval_set(1, 1), interval_set(2, value))
        for value in (0.5, "bad")
    ]
    trees = [parse(xml)[0].tree() for xml in documents]
    rows = [
        (1, "t", as_json(trees[0])),
        (2, "t", as_json(trees[0])),
        (2, "t", as_json(trees[1])),
    ]
    folder = write_tables(tmp_path, landed_channels=rows)
    raw_df = landed.register_raw_view(
        landed.read_landed(spark, f"{folder}/landed_channels.parquet"), "stopped"
    )
    load = landed.stage_landed(raw_df, Run(spark, f"{database}.m"))

    sets = trees[0]["ContiguousIntervalSets"]
    staged_df = load.run.read(STAGE_SUFFIX).selectExpr(
        "run_id", "to_json(contig_interval_sets)", "to_json(contig_interval_set)"
    )
    assert_rows_equal(
        staged_df,
        [
            (1, as_json(sets), as_json(set_tree))
            for set_tree in sets["ContiguousIntervalSet"]
        ],
    )
    assert_rows_equal(load.rejected(), [(2, "uncastable: no double: bad")])
    assert table_names(spark, database) == {"m_stage", "m_rejected"}
    query = "SELECT CHANNELS_CHANNEL:ChannelID['@ServicePointChannelID']::string FROM stopped"
    assert_rows_equal(spark.sql(query), [("1:1",)] * 3)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [0.5, 0.5]),
        ({"below": None}, [0.5, 0.5, 2, 3]),
        ({"measure_attribute": "STATUSREF"}, [1]),
    ],
)
def test_select_low_values_accepts_attribute_and_threshold(spark, options, expected):
    measures_df = select_low_values(deliveries(spark, METERS), **options).select(
        "the_measure"
    )
    assert_rows_equal(measures_df, [(value,) for value in expected])


def test_invalid_file_rejects_only_its_own_batch(spark, database):
    invalid_batch_df = deliveries(spark, catalog(book("a")), None)
    valid_batch_df = deliveries(
        spark, catalog(book("b", genre="Sea")), catalog(), first_id=24
    )
    load_atomic_batches(invalid_batch_df.union(valid_batch_df), f"{database}.books")

    assert_rows_equal(
        spark.table(f"{database}.books").select("book_id", "genre"), [("b", "Sea")]
    )
    rejected_df = spark.table(f"{database}.books_stopped")
    assert_rows_equal(rejected_df.select("file_id", "is_bad"), [(0, False), (1, True)])


def test_cli_load_prints_preview(spark, database, tmp_path, capsys):
    folder = write_files(tmp_path, {"books.xml": catalog(book("bk1", title="Tide"))})
    main(
        [
            "load",
            "catalog",
            folder,
            f"{database}.books",
            "--run-time",
            RUN_TIME.isoformat(),
        ]
    )

    assert "Tide" in capsys.readouterr().out
    assert spark.table(f"{database}.books_{RUN_TIMESTAMP}_flat").count() == 1


def test_cli_query_writes_result(spark, supplied_dir, tmp_path):
    main(
        [
            "query",
            "catalog_preview",
            supplied_dir,
            "--output",
            str(tmp_path / "preview"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 12
