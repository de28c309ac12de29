"""Scalability tests for operators: physical plans, data skew and long graph chains."""

import re
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.sql import functions as F

from shelfwright.operators import (
    crawl,
    fetches,
    identity,
    importance,
    links,
    pagination,
    skew,
)
from shelfwright.queries import all_queries
from shelfwright.schemas import LEAF_CATEGORIES, TARGETS
from shelfwright.sources.tables import read_table
from tests import odd_tables
from tests.compare import assert_same_rows, rows
from tests.frames import NOON, make_listing_page, fetch_log, create_df
from tests.plain_crawl import ReferenceCrawl

QUERIES = all_queries()


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After an action, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def passes(monkeypatch):
    """Record the names of the tables materialized during graph operator iterations."""
    table_names = []
    original_fn = links.materialize_measured

    def spy(df, name, **metrics):
        table_names.append(name)
        return original_fn(df, name, **metrics)

    for module in (links, identity):
        monkeypatch.setattr(module, "materialize_measured", spy)
    return table_names


def test_clean_products_shuffles_once_and_parses_each_price_once(spark, sample_dir):
    plan = get_physical_plan(QUERIES["clean_products"](spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("translate("), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert "scraped_at" not in plan


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("extract_listings", 1),
        ("extract_sub_categories", 1),
        ("extract_embedded_json", 0),
        ("selector_drift", 1),
    ],
)
def test_fetch_log_is_parsed_once_and_not_shuffled(
    spark, sample_dir, name, python_steps
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert (
        plan.count("ArrowEvalPython") == python_steps and "BatchEvalPython" not in plan
    )
    assert plan.index("Exchange") < plan.index("html#")


@pytest.mark.parametrize(
    ("visit", "source"),
    [
        (crawl.visit_targets, "target_urls"),
        (crawl.visit_sub_categories, "sub_category_feed"),
        (crawl.visit_leaves, "leaf_category_feed"),
        (None, None),
    ],
)
def test_crawl_shuffles_no_html_and_has_one_arrow_udf_step(
    spark, sample_dir, visit, source
):
    pages_df = fetches.filter_usable_fetches(read_table(spark, sample_dir, "fetch_log"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        if visit:
            df = visit(
                read_table(spark, sample_dir, source), crawl.page_contents(pages_df)
            )
        else:
            df = pagination.result_pages(pages_df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not re.search("html|body|state_json", str(shuffle_inputs))
    assert plan.count(") ArrowEvalPython") == 1


def test_skewed_leaf_url_is_spread_across_partitions(spark):
    pages = [
        (f"/{n}", 0, 200, make_listing_page(("Saw", "5", "/s"))) for n in range(1500)
    ]
    leaves = [
        ("a", "b", str(n), None, None, f"/{n if n % 3 else 0}") for n in range(1500)
    ]
    contents = crawl.page_contents(
        fetches.filter_usable_fetches(fetch_log(spark, pages))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        visits = crawl.visit_leaves(create_df(spark, leaves, LEAF_CATEGORIES), contents)
        key_partitions = rows(visits.select("url_key", F.spark_partition_id()))
        partition_ids = [
            partition_id for key, partition_id in key_partitions if key == "/0"
        ]
    assert len(partition_ids) == 500 and len(set(partition_ids)) >= 3


def test_time_and_status_filters_are_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        filters = get_physical_plan(
            QUERIES["latest_pages"](spark, sample_dir)
        ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(fetched_at" in filters
        and "LessThanOrEqual(status,299)" in filters
    )


@pytest.mark.parametrize("name", ["cheapest_per_leaf", "sample_products_for_review"])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, name):
    assert ", Partial" in get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "retry_chains",
        "url_key",
        "frequent_name_words",
        "sample_products_for_review",
        "plan_crawl_batches",
    ],
)
def test_reused_table_is_scanned_once(spark, sample_dir, name):
    result = QUERIES[name](spark, sample_dir)
    result.collect()
    assert get_physical_plan(result).count("FileScan") == 1


def test_aqe_splits_hot_key_in_group_size_join(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id)")
    )
    with settings(spark, skew_conf):
        group_size_df = skew.with_group_size(df, ["key"], "size")
        totals = group_size_df.groupBy("size").agg(F.count("*"), F.max("id"))
        assert rows(totals.collect()) == [(1, 40_000, 59_999), (20_000, 20_000, 59_997)]
    assert "skew=true" in get_physical_plan(totals)


def test_running_total_matches_window_sum(spark):
    df = spark.range(500).selectExpr(
        "nullif(id % 3, 0) AS key", "id", "id % 7 AS weight"
    )
    result = skew.running_total(
        df, ["key"], F.floor(F.col("id") / 40), "id", F.col("weight")
    )
    expected = df.selectExpr(
        "key",
        "id",
        "sum(weight) OVER (PARTITION BY key ORDER BY id)",
        "sum(weight) OVER (PARTITION BY key)",
    )
    assert_same_rows(result.select("key", "id", "running", "total"), expected)


def test_salted_join_matches_unsalted_join(spark):
    left = spark.range(90).selectExpr("if(id < 50, 0, id) AS key", "id % 45 AS a")
    right = spark.range(70).selectExpr("if(id < 30, 0, id) AS key", "id AS b")
    assert_same_rows(
        skew.salted_join(left, right, ["key"], rows_per_salt=7), left.join(right, "key")
    )


def test_connected_components_converges_in_few_iterations_on_long_chain(spark, passes):
    nodes = Random(0).sample([f"{n:04d}" for n in range(600)], 600)
    edges = [*zip(nodes, nodes[1:]), *(("hub", f"spoke {n}") for n in range(300))]
    components = identity.connected_components(
        create_df(spark, edges, "node string, other string")
    )
    assert rows(components.groupBy("component").count().select("count")) == [
        (301,),
        (600,),
    ]
    assert len(passes) <= 20


@pytest.fixture
def long_loop(spark):
    """Build a synthetic leaf category of 150 result pages, the last linking back to page 100."""
    pages = [
        (
            f"https://a.example/{n}",
            0,
            200,
            f'<a rel=next href="{n + 1 if n < 149 else 100}">Next</a>',
        )
        for n in range(150)
    ]
    cards = [make_listing_page(("Saw", "5", f"/{n // 2}")) for n in range(150)]
    return fetches.get_latest_usable_pages(
        fetch_log(spark, [(*p[:3], p[3] + c) for p, c in zip(pages, cards)])
    )


def test_long_pagination_chain_takes_few_iterations(spark, long_loop, passes):
    leaves = create_df(
        spark,
        [(*[None] * 5, f"https://a.example/{n}") for n in (0, 120)],
        LEAF_CATEGORIES,
    )
    assert rows(pagination.follow_pagination(leaves, long_loop)) == [
        ("https://a.example/0", 150, 1, 75, "loop"),
        ("https://a.example/120", 50, 1, 25, "loop"),
    ]
    assert len(passes) <= 10


@pytest.fixture
def walked(monkeypatch):
    """Record the number of rows produced by each pagination traversal."""
    row_counts = []
    original_fn = pagination.walk_tails

    def spy(graph, tails):
        traversal_df = original_fn(graph, tails)
        row_counts.append(traversal_df.count())
        return traversal_df

    monkeypatch.setattr(pagination, "walk_tails", spy)
    return row_counts


def test_chain_is_traversed_once_when_every_page_is_an_entry_point(spark, walked):
    urls = [f"https://a.example/{n}" for n in range(2000)]
    bodies = (
        f"<a rel=next href={n + 1}></a>" + make_listing_page(("", "", n // 2))
        for n in range(2000)
    )
    log = fetch_log(spark, [(url, 0, 200, body) for url, body in zip(urls, bodies)])
    leaves = create_df(spark, [(*[None] * 5, url) for url in urls], LEAF_CATEGORIES)
    result = pagination.follow_pagination(leaves, fetches.filter_usable_fetches(log))
    expected = [
        (url, 2000 - n, 1, 1000 - n // 2, "missing_page") for n, url in enumerate(urls)
    ]
    assert_same_rows(result, expected)
    assert walked == [1999]


def test_leaves_with_same_next_page_share_one_traversal(spark, long_loop, walked):
    urls = [f"https://a.example/leaf{n}" for n in range(500)]
    html = '<a rel=next href="90"></a>' + make_listing_page(
        ("Saw", "5", "/own"), ("Saw", "5", "/60")
    )
    first_pages = fetches.get_latest_usable_pages(
        fetch_log(spark, [(url, 0, 200, html) for url in urls], 1000)
    )
    leaves = create_df(spark, [(*[None] * 5, url) for url in urls], LEAF_CATEGORIES)
    result = pagination.follow_pagination(leaves, long_loop.union(first_pages))
    assert_same_rows(result, [(url, 61, 2, 31, "loop") for url in urls])
    # 60 pages starting at the shared second page, plus a separate traversal of the 50-page cycle.
    assert walked == [60 + 50]


def test_traversals_match_reference_on_random_pagination_graph(spark, tmp_path):
    rng, base_url = Random(0), "https://a.example/"

    def make_html(page: int) -> str:
        next_page = page // 8 * 8 + rng.randrange(9)
        cards = [("Saw", "5", f"/{rng.randrange(12)}") for _ in range(rng.randrange(4))]
        return f'<a rel=next href="{next_page}"></a>' * (
            page % 11 > 0
        ) + make_listing_page(*cards)

    tables = {
        "fetch_log": [
            (n, f"{base_url}{n}", NOON, 200, make_html(n)) for n in range(400) if n % 13
        ],
        "leaf_category_feed": [(*[None] * 5, f"{base_url}{n}") for n in range(400)],
        "target_urls": [(f"{base_url}{n}",) for n in range(0, 400, 7)],
    }
    data_dir = odd_tables.write(tmp_path, tables)
    for name in ("follow_pagination", "link_depth"):
        assert_same_rows(
            QUERIES[name](spark, data_dir), getattr(ReferenceCrawl(data_dir), name)()
        )


def test_link_depth_reaches_deep_pages_in_few_iterations(spark, long_loop, passes):
    seed_url = "https://a.example/0"
    depths = links.link_depth(
        create_df(spark, [(seed_url,)], TARGETS), links.link_graph(long_loop)
    )
    assert_same_rows(
        depths, [(f"https://a.example/{n}", n, seed_url) for n in range(150)]
    )
    assert len(passes) <= 20


def test_non_pagination_chain_takes_few_iterations_and_writes_each_page_once(
    spark, monkeypatch
):
    row_counts = []
    original_fn = links.materialize_measured

    def spy(df, name, **metrics):
        materialized_df, metric_values = original_fn(df, name, **metrics)
        row_counts.extend([materialized_df.count()] if name == "improved" else [])
        return materialized_df, metric_values

    monkeypatch.setattr(links, "materialize_measured", spy)
    urls = [f"https://a.example/{n}" for n in range(100)]
    pages = [(url, 0, 200, f"<a href=0><a href={n + 1}>") for n, url in enumerate(urls)]
    graph = links.link_graph(fetches.get_latest_usable_pages(fetch_log(spark, pages)))
    depths = links.link_depth(create_df(spark, [(urls[0],)], TARGETS), graph)
    assert_same_rows(depths, [(url, n, urls[0]) for n, url in enumerate(urls)])
    assert len(row_counts) <= 8 and sum(row_counts) == 100


def test_page_importance_matches_with_and_without_broadcast(spark, monkeypatch):
    outlinks = {"a": "b", "b": "ac", "c": "", "d": "ad"}
    anchors = {
        page: "".join(f"<a href={dst}>" for dst in targets)
        for page, targets in outlinks.items()
    }
    log = fetch_log(
        spark,
        [(f"https://a.example/{page}", 0, 200, html) for page, html in anchors.items()],
    )
    graph = links.link_graph(fetches.get_latest_usable_pages(log))
    broadcast_ranks = dict(rows(importance.page_importance(graph)))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert dict(rows(importance.page_importance(graph))) == pytest.approx(
        broadcast_ranks, rel=1e-3
    )
