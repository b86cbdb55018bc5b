"""Tests for the XML parser helper and column functions."""

from xml.sax.saxutils import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tagmill.functions import casts, dom
from tagmill.session import setting
from tests.brute_force import documents
from tests.helpers import assert_rows_equal
from tests.odd_data import (
    DATES,
    XML_NAMES,
    INVALID_NUMBERS,
    INVALID_TIMESTAMPS,
    VALID_NUMBERS,
    element,
)

TEXT = st.text(" \t\na0\"\\<&'é\u2028\U0001f600", max_size=4)


def elements_around(content):
    return st.builds(
        lambda tag, parts, attributes: element(tag, "".join(parts), **attributes),
        st.sampled_from([*XML_NAMES, ":z", "_"]),
        st.lists(content, max_size=4),
        st.dictionaries(st.sampled_from(XML_NAMES), TEXT, max_size=2),
    )


DOCUMENTS = elements_around(
    st.recursive(TEXT.map(escape), elements_around, max_leaves=12)
)


@given(DOCUMENTS, st.sampled_from(["utf-8", "utf-8-sig", "utf-16"]))
def test_tree_json_matches_recursive_reference(text, encoding):
    root, error = dom.parse(text.encode(encoding))
    assert error is None
    assert dom.tree_json(root) == documents.as_json(documents.parse(text)[0].tree())


@given(
    st.lists(st.dictionaries(st.sampled_from("ab"), TEXT | st.just("%s")), min_size=2)
)
def test_empty_element_lists_match_recursive_reference(item_attributes):
    text = element(
        "list", "".join(element("item", **attrs) for attrs in item_attributes)
    )
    root, _ = dom.parse(text.encode())
    assert dom.tree_json(root) == documents.as_json(documents.parse(text)[0].tree())


def test_uniform_list_is_serialized_without_per_item_calls(monkeypatch):
    visited, original_own_text = [], dom.own_text
    monkeypatch.setattr(
        dom,
        "own_text",
        lambda node: visited.append(node.tag) or original_own_text(node),
    )
    text = element("list", "".join(element("item", b=str(n), a="x") for n in range(50)))
    root, _ = dom.parse(text.encode())
    assert dom.tree_json(root) == documents.as_json(documents.parse(text)[0].tree())
    assert visited == ["list"]


@given(st.lists(DOCUMENTS, max_size=4), st.data())
def test_truncated_document_keeps_exactly_its_complete_records(records, data):
    xml_bytes = f"<root>{''.join(records)}</root>".encode()
    truncate_at = data.draw(st.integers(len("<root>"), len(xml_bytes) - 1))
    end_offsets = [
        len(f"<root>{''.join(records[: n + 1])}".encode()) for n in range(len(records))
    ]

    root, error = dom.parse(xml_bytes[:truncate_at])
    assert (len(root), error.offset) == (
        sum(end <= truncate_at for end in end_offsets),
        truncate_at,
    )


def test_entities_are_neither_expanded_nor_fetched(tmp_path):
    # Synthetic XXE and entity expansion payloads.
    (tmp_path / "private").write_text("private")
    for entity in (
        f'e SYSTEM "file://{tmp_path}/private"',
        'e "private"',
        '% e "private"',
    ):
        root, error = dom.parse(f"<!DOCTYPE a [<!ENTITY {entity}>]><a>&e;</a>".encode())
        assert (root, error.message) == (None, "declares the entity e")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_enforce_strict_formats(spark, ansi):
    timestamps = [
        "2024-03-10T02:30:00-00:30",
        "2024-11-03T01:30:00Z",
        "1582-10-10T23:59:59+23:59",
    ]
    texts = [*VALID_NUMBERS, *INVALID_NUMBERS, *DATES, *INVALID_TIMESTAMPS, *timestamps]
    texts += [f"{timestamps[1]}\n", "9" * 5000 + "x", None]
    text_col = col("text")
    cast_fns = (casts.to_number, casts.to_date, casts.wall_time, casts.instant)
    reference_fns = (documents.number, documents.day, documents.wall, documents.time)
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        input_df = spark.createDataFrame([(value,) for value in texts], "text string")
        result_df = input_df.select(text_col, *[fn(text_col) for fn in cast_fns])
        assert_rows_equal(
            result_df,
            [(value, *[fn(value) for fn in reference_fns]) for value in texts],
        )
