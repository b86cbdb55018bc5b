"""Tests that queries on landed JSON match their reference SQL in DuckDB."""

import duckdb
import pytest

from tagmill.plans.meter import landed_sql
from tagmill.queries import meter
from tests.helpers import assert_rows_equal

STATEMENTS = {
    meter.landed_path_extract: landed_sql.NESTED_PATHS_SQL,
    meter.landed_set_members: landed_sql.SET_MEMBERS_SQL,
    meter.meter_stage_from_raw: landed_sql.STAGED_MEASURES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        landed = connection.read_parquet(f"{data_dir}/landed_channels.parquet")
        landed.create_view("landed_channels")
        expected = connection.sql(STATEMENTS[query])
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())
