"""Check that each query with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lanebook.queries import all_queries, sql
from tests.support import LARGE_DATA_CONF, assert_same_table, run_sql, session_settings

QUERIES = all_queries()
STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module", params=["sample_data", "awkward_data"])
def results(request, spark):
    """Yield the data directory and a future for each selected query.

    Queries run concurrently because each leaves most cores idle on small data. The `awkward_data`
    run forces the large-table code paths, so both branches of every size check are covered.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    test_params = (item.callspec.params for item in selected_tests)
    query_names = [
        params["name"] for params in test_params if params["results"] == request.param
    ]
    conf_overrides = LARGE_DATA_CONF if request.param == "awkward_data" else {}
    with session_settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    assert_same_table(futures[name].result(), run_sql(data_dir, STATEMENTS[name]))
