"""Tests comparing built-in queries that have exact results with brute-force implementations."""

import pytest

from tagmill.operators import timeline
from tagmill.queries import adhoc, catalog, intake, meter, portfolio
from tests import brute_force
from tests.helpers import assert_rows_equal, run_with_schema_check

EXACT = [
    adhoc.document_layouts,
    adhoc.dotted_path_flatten,
    adhoc.lists_to_rows,
    adhoc.mapped_feed_load,
    adhoc.path_column_names,
    adhoc.records_at_any_depth,
    adhoc.schema_discovery,
    adhoc.xml_node_table,
    adhoc.xml_to_json,
    catalog.catalog_genre_rollup,
    catalog.catalog_history,
    catalog.catalog_load,
    catalog.catalog_preview,
    catalog.catalog_run_diff,
    catalog.catalog_same_book_groups,
    catalog.catalog_series_chains,
    catalog.catalog_top_authors,
    catalog.catalog_typed_projection,
    catalog.catalog_upsert,
    catalog.run_stamped_loads,
    catalog.strict_batch_load,
    intake.cast_rejects,
    intake.damaged_file_salvage,
    intake.schema_drift,
    intake.stored_run_inventory,
    meter.channel_time_casts,
    meter.landed_path_extract,
    meter.landed_set_members,
    meter.meter_channel_table,
    meter.meter_corrections_merge,
    meter.meter_coverage_gaps,
    meter.meter_daily_usage,
    meter.meter_gap_fill,
    meter.meter_hourly_load,
    meter.meter_interval_series,
    meter.meter_load,
    meter.meter_load_reconciliation,
    meter.meter_load_restart,
    meter.meter_low_values,
    meter.meter_peak_share,
    meter.meter_reading_rows,
    meter.meter_register_check,
    meter.meter_restatements,
    meter.meter_set_audit,
    meter.meter_stage_from_raw,
    meter.meter_stuck_runs,
    meter.meter_usage_outliers,
    meter.reading_attribute_unpivot,
    meter.sender_scorecard,
    meter.service_point_net_usage,
    portfolio.portfolio_daily_prices,
    portfolio.portfolio_holding_changes,
    portfolio.portfolio_load,
    portfolio.portfolio_price_fill,
    portfolio.portfolio_raw_landing,
]
BLOCKED_IF_LARGE = [
    catalog.catalog_history,
    portfolio.portfolio_holding_changes,
    portfolio.portfolio_price_fill,
]


def assert_equals_brute_force(spark, data_dir, query):
    reference_module = getattr(brute_force, query.__module__.rpartition(".")[2])
    assert_rows_equal(
        run_with_schema_check(query, spark, data_dir),
        getattr(reference_module, query.__name__)(data_dir),
    )


@pytest.mark.parametrize("query", EXACT, ids=lambda query: query.__name__)
def test_query_matches_brute_force(spark, data_dir, query):
    assert_equals_brute_force(spark, data_dir, query)


@pytest.mark.parametrize("query", BLOCKED_IF_LARGE, ids=lambda query: query.__name__)
def test_query_matches_brute_force_with_block_partitioning(
    spark, data_dir, monkeypatch, query
):
    monkeypatch.setattr(timeline, "MAX_GROUP_ROWS", 0)
    assert_equals_brute_force(spark, data_dir, query)
