"""Compare each deterministic query with its reference SQL or brute-force implementation."""

from functools import cache

import pytest

from shelfwright.queries import all_queries
from tests.compare import assert_same_rows, rows, run_sql, get_query_sql
from tests.plain_crawl import ReferenceCrawl

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
REFERENCE_QUERY_NAMES = [
    name
    for name in QUERIES
    if hasattr(ReferenceCrawl, name) and name != "page_importance"
]
NAMES_REQUIRING_KEY = [
    "partition_json_records",
    "partition_leaf_categories",
    "partition_manifest",
    "require_key",
    "write_partitioned",
]

get_reference_crawl = cache(ReferenceCrawl)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(get_query_sql(QUERIES[name]), data_dir)
    result = QUERIES[name](spark, data_dir)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_query_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(get_reference_crawl(data_dir), name)())
    assert expected
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


def test_page_importance_approximates_exact_solution(spark, data_dir):
    ranks = dict(rows(QUERIES["page_importance"](spark, data_dir)))
    assert ranks == pytest.approx(
        dict(get_reference_crawl(data_dir).page_importance()), rel=1e-3
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_leaf_urls_include_all_stage_two_urls(spark, data_dir):
    leaf_urls = {url for _, url in rows(QUERIES["leaf_url"](spark, data_dir))}
    assert leaf_urls >= {
        row[-1] for row in get_reference_crawl(data_dir).crawl_leaf_categories()
    }


@pytest.mark.parametrize("name", NAMES_REQUIRING_KEY)
def test_partitioning_raises_on_empty_tables(spark, empty_dir, name):
    with pytest.raises(KeyError):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in NAMES_REQUIRING_KEY]
)
def test_query_returns_empty_result_for_empty_tables(spark, empty_dir, name):
    expected = (
        [(stage, *[0] * 6) for stage in (1, 2, 3)] if name == "crawl_funnel" else []
    )
    assert rows(QUERIES[name](spark, empty_dir)) == expected
