"""Compare exact-result queries with reference SQL on sample, edge-case, skewed and empty books."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverbook.distributed import joins
from coverbook.plans.catalog import named_queries, query_sql
from tests.books import awkward_book, empty_book
from tests.helpers import (
    assert_same_table,
    append_input_files,
    split_into_chunks,
    run_sql,
)

QUERIES, SQL = named_queries(), query_sql()
ORDERED_REPORTS = [
    name for name, sql in SQL.items() if sql.splitlines()[-1].startswith("ORDER BY")
]
BOOK_BUILDERS = {
    "awkward": awkward_book,
    "lopsided": lambda: awkward_book(size=2000, hot_share=1 / 3),
    "empty": empty_book,
}


@pytest.fixture(scope="module", params=["sample", *BOOK_BUILDERS])
def book_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        yield sample_dir
        return
    data_dir = tmp_path_factory.mktemp(request.param)
    for table_name, rows in BOOK_BUILDERS[request.param]().items():
        for chunk in split_into_chunks(rows, 2):
            append_input_files(data_dir, **{table_name: chunk})
    with pytest.MonkeyPatch.context() as patch:
        # Lower the hot-key threshold so that these small books still trigger salting.
        patch.setattr(joins, "HOT_KEY_ROWS", 100)
        yield str(data_dir)


@pytest.fixture(scope="module")
def results(request, spark, book_dir):
    """Submit the selected queries concurrently, as a serial run would leave most cores idle."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, book_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(name, results, book_dir):
    assert_same_table(results[name].result(), run_sql(SQL[name], book_dir))


@pytest.mark.parametrize("name", ORDERED_REPORTS)
def test_report_row_order_matches_reference_sql(name, results, book_dir):
    assert results[name].result()[0] == run_sql(SQL[name], book_dir)[0]
