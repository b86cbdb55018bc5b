"""Tests for mapping-driven feed loads, using synthetic order data."""

import json
from datetime import date, datetime

import pytest

from tagmill.__main__ import main
from tagmill.plans import mapped
from tagmill.plans.mapped import FeedMapping, load_mapped
from tests.helpers import assert_rows_equal, deliveries, table_names, write_files

ORDERS_MAPPING = {
    "root": "orders",
    "columns": [{"name": "day", "path": ["@day"], "data_type": "date"}],
    "levels": [
        {
            "path": ["a", "b", "order"],
            "position": "order",
            "columns": [{"name": "name", "path": ["@id"]}],
        },
        {"path": ["box"], "position": "box_pos"},
        {
            "path": ["lines", "line"],
            "position": "line_pos",
            "columns": [{"name": "amount", "path": [], "data_type": "double"}],
        },
    ],
}
ORDERS_XML = """<orders day="2024-02-29"><a><b><order id="007">
    <box><lines><line>1</line><line>2.5</line></lines></box><box/></order>
    <order/></b></a></orders>"""
ORDER_DATE = date(2024, 2, 29)
EXPECTED_ROWS = [
    (0, 0, 0, 0, ORDER_DATE, "007", 1.0),
    (0, 0, 0, 1, ORDER_DATE, "007", 2.5),
    (0, 0, 1, None, ORDER_DATE, "007", None),
    (0, 1, None, None, ORDER_DATE, None, None),
]


def test_loads_nested_lists_and_rejects_files_with_cast_errors(spark, database):
    documents = [
        ORDERS_XML,
        ORDERS_XML.replace("2.5", "n/a"),
        ORDERS_XML.replace("02-29", "02-30"),
        "<orders/>",
        "<x/>",
    ]
    mapping = FeedMapping.from_dict(ORDERS_MAPPING)
    load = load_mapped(
        spark, deliveries(spark, *documents), f"{database}.o", mapping=mapping
    )
    assert_rows_equal(load.rows, EXPECTED_ROWS)
    reasons_df = load.rejected().selectExpr(
        "file_id", "substring_index(reason, ':', 1)"
    )
    assert_rows_equal(
        reasons_df, [(1, "uncastable"), (2, "uncastable"), (4, "wrong_root")]
    )
    layers = {name.rpartition("_")[2] for name in table_names(spark, database)}
    assert layers == {"stage", "rejected"}


def test_failed_load_preserves_completed_layers_and_resumes(
    spark, database, monkeypatch
):
    mapping = FeedMapping.from_dict(ORDERS_MAPPING)
    load_kwargs = {
        "base": f"{database}.o",
        "run_time": datetime(2024, 1, 2),
        "mapping": mapping,
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(mapped, "_stage_layer", lambda *_: 1 / 0)
        load_mapped(spark, deliveries(spark, ORDERS_XML), **load_kwargs)
    raw_df = spark.sql(
        f"SELECT day, RECORD:['@id']::string FROM {database}.o_01022024_00_00_00"
    )
    assert_rows_equal(raw_df, [("2024-02-29", "007"), ("2024-02-29", None)])
    assert_rows_equal(
        load_mapped(spark, "the files are gone", **load_kwargs, resume=True).rows,
        EXPECTED_ROWS,
    )


def test_cli_accepts_mapping_with_filter(spark, database, tmp_path):
    write_files(
        tmp_path,
        {
            "a.xml": ORDERS_XML,
            "m.json": json.dumps(ORDERS_MAPPING | {"where": "amount > 2"}),
        },
    )
    options = [f"--mapping={tmp_path}/m.json", "--run-time=2024-01-02"]
    main(["load", "mapped", f"{tmp_path}/a.xml", f"{database}.o", *options])
    staged_df = spark.table(f"{database}.o_01022024_00_00_00_stage")
    assert_rows_equal(staged_df.drop("file_id", "file_path"), [EXPECTED_ROWS[1][1:]])


@pytest.mark.parametrize("name", ["file_id", "Reason", "a b", "AMOUNT"])
def test_rejects_invalid_column_names(name):
    with pytest.raises(ValueError, match="column name"):
        FeedMapping.from_dict(
            ORDERS_MAPPING | {"columns": [{"name": name, "path": []}]}
        )
