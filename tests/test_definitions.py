"""Compare each query with its SQL definition on sample, edge-case and empty tables."""

import pytest

from earnmark.queries.catalog import all_queries
from tests.support import assert_matches_sql_definition, get_sample_data_dir

QUERIES = all_queries()


def test_comparison_detects_missing_duplicate_row(spark, awkward):
    result_df = QUERIES["clean_click_feed"](spark, awkward)
    with pytest.raises(AssertionError, match="missing"):
        assert_matches_sql_definition(result_df.distinct(), awkward, "clean_click_feed")
