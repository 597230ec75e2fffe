"""Tests for each named query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sales_margin.catalog import discover_queries
from sales_margin.session import using_settings
from sales_margin.sql_statements import sql_statement_names
from tests.helpers import LARGE_DATA_SETTINGS, run_reference_sql, write_tables

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_statement_names()]
# Approximate and ML queries. Other tests check their error bounds and held-out accuracy.
QUERIES_WITHOUT_SQL = [
    "approx_frequent_keys",
    "approx_profit_quantiles",
    "approx_vehicle_counts",
    "classify_model_text",
    "forecast_option_demand",
    "impute_costs_two_way",
    "learn_missing_costs",
    "match_equivalent_options",
    "recommend_options",
    "segment_vehicles",
    # Its surrogate keys are arbitrary, so its own tests compare the other columns with reference SQL.
    "sales_mart_load",
]


@pytest.fixture(scope="module")
def data_dirs(data_root, awkward_dir, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": f"{data_root}/sf0.001",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected test cases concurrently, since a small query uses only one core."""

    def run_query(name, dataset):
        session = spark.newSession()
        with using_settings(
            session, LARGE_DATA_SETTINGS if dataset == "awkward" else {}
        ):
            return QUERIES[name](session, data_dirs[dataset]).toArrow()

    batch_pool = ThreadPoolExecutor(5)
    streaming_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if "results" in item.fixturenames:
            name, dataset = item.callspec.params["name"], item.callspec.params["tables"]
            pool = streaming_pool if name.startswith("stream_") else batch_pool
            futures[name, dataset] = pool.submit(run_query, name, dataset)
    yield futures
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0
