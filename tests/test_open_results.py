"""Invariant and error-bound tests for queries with approximate, sampled or non-unique results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shelfwright.models import tiers
from shelfwright.operators import crawl_reports
from shelfwright.queries import crawl, models, prices, products, runs
from shelfwright.queries import sql_parts as sql
from shelfwright.schemas import PRODUCTS
from shelfwright.sources.tables import read_table
from tests.compare import rows, run_sql
from tests.frames import create_df


def test_approx_distinct_products_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT ['category_run', 'category', 'run', 'all'][grouping(category, run_date) + 1],
            category, run_date, count(DISTINCT url)
        FROM {sql.trim_listings("raw_listings")} WHERE url <> '' GROUP BY CUBE (category, run_date)"""
    expected = {row[:3]: row[3] for row in rows(run_sql(exact_sql, data_dir))}
    estimates = {
        row[:3]: row[3] for row in rows(runs.approx_distinct_products(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    prices_sql = f"SELECT sub_category, list(price ORDER BY price) FROM {sql.CLEANED_LISTINGS} GROUP BY ALL"
    groups = dict(rows(run_sql(prices_sql, data_dir)))
    result = rows(prices.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == [
        (g, pct) for g in groups for pct in (5, 25, 50, 75, 95)
    ]
    for group, pct, listing_count, price in result:
        min_rank = bisect_left(groups[group], price) + 1
        max_rank = bisect_right(groups[group], price)
        tolerance = listing_count / 100 + 1
        assert listing_count == len(groups[group]) and min_rank <= max_rank
        assert min_rank - tolerance <= listing_count * pct / 100 <= max_rank + tolerance


def test_review_samples_have_expected_size_and_weight(spark, data_dir):
    population = set(
        rows(run_sql(f"SELECT {sql.PRODUCT} FROM {sql.PRODUCTS}", data_dir))
    )
    sizes = Counter(product[1] for product in population)
    sample = rows(products.sample_products_for_review(spark, data_dir))
    assert len({row[:5] for row in sample} & population) == len(sample)
    assert Counter(row[1] for row in sample) == {
        group: min(n, 10) for group, n in sizes.items()
    }
    assert all(
        row[5:] == (sizes[row[1]], sizes[row[1]] / min(sizes[row[1]], 10))
        for row in sample
    )


def test_crawl_batches_are_balanced(spark, data_dir):
    leaves = read_table(spark, data_dir, "leaf_category_feed")
    pages_sql = f"SELECT DISTINCT {sql.slug('sub_category')}, url_key FROM {sql.COMPLETE_LEAVES}"
    planned_df = crawl.plan_crawl_batches(spark, data_dir).select("slug", "url_key")
    assert rows(planned_df) == rows(run_sql(pages_sql, data_dir))
    plan = rows(crawl_reports.plan_crawl_batches(leaves, 3))
    batch_sizes = defaultdict(Counter)
    assert plan == rows(
        crawl_reports.plan_crawl_batches(leaves.union(leaves).repartition(3), 3)
    )
    for slug, _, batch_no, num_batches in plan:
        batch_sizes[slug, num_batches][batch_no] += 1
    for (_, num_batches), counts in batch_sizes.items():
        assert num_batches == math.ceil(counts.total() / 3)
        assert sorted(counts) == list(range(1, num_batches + 1))
        assert max(counts.values()) - min(counts.values()) <= 1


def brute_force_min_split_cost(price_counts: list[tuple[float, int]]) -> float:
    log_prices = np.log([price for price, _ in price_counts])
    weights = np.array([n for _, n in price_counts])
    cum_count, cum_sum, cum_sum_sq = (
        np.cumsum([0, *weights * log_prices**power]) for power in (0, 1, 2)
    )

    def compute_sse(start: int, end: int) -> float:
        sum_sq = cum_sum_sq[end] - cum_sum_sq[start]
        return sum_sq - (cum_sum[end] - cum_sum[start]) ** 2 / (
            cum_count[end] - cum_count[start]
        )

    splits = combinations(range(1, len(price_counts)), 2)
    return min(
        (
            compute_sse(0, a) + compute_sse(a, b) + compute_sse(b, len(price_counts))
            for a, b in splits
        ),
        default=0.0,
    )


def test_price_tiers_are_ordered_and_near_optimal(spark, data_dir):
    result = rows(models.price_tiers(spark, data_dir))
    by_category = defaultdict(list)
    counts_sql = f"SELECT category, price, count(*) FROM {sql.PRODUCTS} WHERE price > 0 GROUP BY ALL"
    assert [row[:3] for row in result] == rows(run_sql(counts_sql, data_dir))
    for category, *row in result:
        by_category[category].append(row)
    for group in by_category.values():
        tier_ids = [tier for _, _, tier, _ in group]
        assert tier_ids == sorted(tier_ids) and set(tier_ids) == set(
            range(1, min(3, len(group)) + 1)
        )
        for tier_id in set(tier_ids):
            residuals = (
                n * math.log(price / mean)
                for price, n, tier, mean in group
                if tier == tier_id
            )
            assert sum(residuals) == pytest.approx(0, abs=1e-8)
    cost = sum(n * math.log(price / mean) ** 2 for _, price, n, _, mean in result)
    assert cost <= 1.01 * sum(
        brute_force_min_split_cost([row[:2] for row in group])
        for group in by_category.values()
    )


def test_near_identical_prices_still_produce_three_tiers(spark):
    df = create_df(
        spark,
        [("c", price) for price in (1000.0, 1000.01, 1e9)],
        "category string, price double",
    )
    assert [row[3] for row in rows(tiers.compute_price_tiers(df))] == [1, 2, 3]
