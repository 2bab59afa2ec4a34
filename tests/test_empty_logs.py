"""Test that queries that iterate, train a model or divide by a total return no rows on empty logs instead of failing."""

import pytest

from tagtrail.plans.index import QUERIES
from tests.support.logs import TABLE_SCHEMAS, InputDataset


@pytest.mark.parametrize(
    "name",
    [
        "approx_tag_audience_overlap",
        "enrich_topics_stream",
        "erase_customers",
        "forecast_tag_demand",
        "frequent_product_sets",
        "predict_session_purchase",
        "product_browse_rank",
        "product_communities",
        "segment_customers",
        "stream_lookup_to_cart",
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    dataset = InputDataset.write(tmp_path, **{table: [] for table in TABLE_SCHEMAS})
    assert QUERIES[name](spark, dataset.path).isEmpty()
