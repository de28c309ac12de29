"""Test batch job outputs, reports, reruns and restarts against a small synthetic site."""

import json
from pathlib import Path

import pytest

from shelfwright import cli
from shelfwright.operators import cleaning, crawl_reports, fetches
from shelfwright.plans import batches, catalog, history, stages
from shelfwright.schemas import (
    LEAF_CATEGORIES,
    PRODUCTS,
    STAGING_BATCHES,
    SUB_CATEGORIES,
    TARGETS,
)
from shelfwright.sources import records
from shelfwright.sources.tables import read_table
from shelfwright.sources.versions import VersionedTable
from tests.compare import assert_same_rows, rows
from tests.frames import (
    make_listing_page,
    fetch_log,
    create_df,
    make_listing_row,
    raw_listings,
)
from tests.plain_crawl import ReferenceCrawl

BASE_URL = "https://shop.example/"
TARGET_LINES = [f"{BASE_URL}tools", "", f" {BASE_URL}bare\t", f"{BASE_URL}gone"]
CATALOG = [
    ("Tools", "(New) Saws", "Saw", 80.0, "/s", "bow", 1),
    ("Tools", "Hand", "Hammer", 1200.0, "/h", "Steel, Forged, claw", 2),
]


@pytest.fixture
def log(spark):
    def make_state_script(*leaves):
        leaf_records = [
            {"name": name, "fname": file_name} for name, file_name in leaves
        ]
        return f"<script>window.__INITIAL_STATE__ = {json.dumps({'mcats': leaf_records})};</script>"

    links = '<li><a href="hand">Hand</a><li><a href="saws">(New) Saws</a><li><a href="x"></a>'
    html_by_path = {
        "tools": f'<h1>Tools</h1><div class="mid"><ul>{links}</ul></div>',
        "bare": "<h1>Nothing</h1>",
        "hand": make_state_script(
            ("claw", "claw"), ("Steel, Forged", "steel"), ("lost", None)
        ),
        "saws": make_state_script(("bow", "bow")),
        "claw.html": make_listing_page(
            ("Hammer", "₹ 1,200 / Piece", "/h"), ("Nail", "Ask Price", "/n")
        ),
        "steel.html": make_listing_page((" Hammer ", "1200", "/h")),
        "bow.html": make_listing_page(("Saw", "80/-", "/s")),
    }
    return fetch_log(
        spark, [(BASE_URL + path, 0, 200, html) for path, html in html_by_path.items()]
    )


@pytest.fixture
def leaf_file(tmp_path):
    leaves = [("Hand", "claw"), ("hand", "steel"), ("(New) Saws", "bow"), ("Hand", "")]
    leaf_records = [
        {
            "category": "Tools",
            "sub_category": sub_category,
            "sub_sub_category": name,
            "sub_sub_category_url": f"{BASE_URL}{name}.html",
        }
        for sub_category, name in leaves
    ]
    (tmp_path / "leaves.json").write_text(json.dumps(leaf_records, indent=2))
    return str(tmp_path / "leaves.json")


def test_duplicates_merge_into_tagged_products(spark):
    listings = [
        make_listing_row(price="₹ 1,200 / Piece"),
        make_listing_row(product=" Hammer ", price="1200"),
        make_listing_row(leaf="Steel, Forged", price="₹ 1,200 / Box"),
        make_listing_row(price="1300"),
        make_listing_row(price="Ask Price"),
        make_listing_row(leaf=None, product=None, price="0", url=""),
    ]
    assert rows(cleaning.clean_products(raw_listings(spark, listings))) == [
        ("Tools", "Hand", None, 0.0, "", "", 0),
        ("Tools", "Hand", "Hammer", 1200.0, "/h", "Steel, Forged, claw", 2),
        ("Tools", "Hand", "Hammer", 1300.0, "/h", "claw", 1),
    ]


def test_build_catalog_reports_outcomes_and_resumes_incomplete_stages(
    spark, log, tmp_path
):
    targets_df = create_df(spark, [(line,) for line in TARGET_LINES], TARGETS)
    initial_build = catalog.build_catalog(targets_df, log, BASE_URL, str(tmp_path))
    assert rows(spark.table("products")) == rows(initial_build.products) == CATALOG
    assert [report.outcomes for report in initial_build.reports] == [
        {"skipped": 1, "no_page": 1, "no_container": 1, "productive": 1},
        {"skipped": 1, "productive": 2},
        {"skipped": 1, "productive": 3},
    ]
    assert spark.read.parquet(str(tmp_path / "problems" / "stage_1")).count() == 3

    for table_name in ("listings", "products"):
        next((tmp_path / table_name).glob("*/_SUCCESS")).unlink()
    resumed_build = catalog.build_catalog(
        targets_df.limit(0), log.limit(0), BASE_URL, str(tmp_path)
    )
    assert [report.stage for report in resumed_build.reports] == [3]
    assert rows(resumed_build.products) == CATALOG


def test_only_unfinished_batches_are_staged(spark, log, leaf_file, tmp_path):
    pages_df = fetches.filter_usable_fetches(log)
    output_path = str(tmp_path / "staged")

    def run(**options) -> int:
        return stages.crawl_listings(
            pages_df, leaf_file, output_path, **options
        ).records

    assert (run(batch="_new_saws"), run(waves=2), run()) == (1, 3, 0)
    staging_table = stages.staged_listings_table(spark, output_path)
    assert sorted(staging_table.partitions()) == ["_new_saws", "hand"]
    assert rows(staging_table.read().select("url")) == [
        ("/h",),
        ("/h",),
        ("/n",),
        ("/s",),
    ]


def test_partition_paths_are_unique_after_rerun(spark, leaf_file, tmp_path):
    for _ in range(2):
        paths = stages.partition_records(
            spark, leaf_file, str(tmp_path / "batches")
        ).paths()
    assert {Path(path).name: spark.read.text(path).count() for path in paths} == {
        "sub_category_slug=_new_saws": 1,
        "sub_category_slug=hand": 3,
    }
    assert len(paths) == 2


def fail_after_commits(monkeypatch, num_commits: int) -> None:
    """Patch `VersionedTable.append` to raise once, after `num_commits` appends across all tables."""
    original_append = VersionedTable.append
    append_calls = []

    def append_or_fail(table, df):
        append_calls.append(table)
        if len(append_calls) == num_commits + 1:
            raise OSError("made-up failure")
        return original_append(table, df)

    monkeypatch.setattr(VersionedTable, "append", append_or_fail)


def test_failed_run_preserves_committed_batches(spark, log, tmp_path, monkeypatch):
    leaf = dict(
        category="Tools",
        sub_sub_category="bow",
        sub_sub_category_url=f"{BASE_URL}bow.html",
    )
    leaf_records = [leaf | {"sub_category": name} for name in "abcdefgh"]
    (tmp_path / "leaves.json").write_text(json.dumps(leaf_records))
    crawl_args = (
        fetches.filter_usable_fetches(log),
        str(tmp_path / "leaves.json"),
        str(tmp_path / "staged"),
    )
    staging_table = stages.staged_listings_table(spark, crawl_args[2])
    fail_after_commits(monkeypatch, 1)
    with pytest.raises(OSError):
        stages.crawl_listings(*crawl_args)
    committed_partitions = staging_table.partitions()
    assert (
        0
        < len(committed_partitions)
        == 8 - stages.crawl_listings(*crawl_args).records
        < 8
    )
    assert committed_partitions.items() < staging_table.partitions().items()
    assert rows(staging_table.read().select("sub_category", "url")) == [
        (name, "/s") for name in "abcdefgh"
    ]


def test_batch_files_succeed_or_fail_independently(
    spark, log, leaf_file, tmp_path, monkeypatch
):
    valid_json = Path(leaf_file).read_text()
    input_dir = tmp_path / "leaves"
    output_path = str(tmp_path / "out")
    (input_dir / "w").mkdir(parents=True)
    # Synthetic batch files, including one truncated file and one empty file.
    files = {"_a.json": valid_json, "w/_a.json": valid_json, "n.json": "[]"}
    files |= {"cut.json": valid_json[:-9], "e.json": ""}
    for name, text in files.items():
        (input_dir / name).write_text(text)

    def run(**options) -> list[tuple]:
        batch_status_df = batches.run_leaf_batches(
            log, str(input_dir), output_path, **options
        )
        return rows(batch_status_df.drop("batch_folder"))

    fail_after_commits(monkeypatch, 1)
    with pytest.raises(OSError):
        run(only_file="_a.json")
    committed_partitions = batches.batch_listings_table(spark, output_path).partitions()
    assert run() == [
        ("_a.json", "_a", "success", 4, 1, 0, 4, None, 1),
        ("cut.json", "cut", "failed", None, None, None, None, "invalid_json", 1),
        ("e.json", "e", "failed", None, None, None, None, "empty", 1),
        ("n.json", "n", "success", 0, 0, 0, 0, None, 1),
        ("w/_a.json", "_a", "success", 4, 1, 0, 4, None, 1),
    ]
    (input_dir / "cut.json").write_text(valid_json)
    assert [row[-2:] for row in run()] == [
        (None, 1),
        (None, 2),
        ("empty", 2),
        (None, 1),
        (None, 1),
    ]
    assert (
        set()
        < committed_partitions.items()
        < batches.batch_listings_table(spark, output_path).partitions().items()
    )
    assert records.read_listings(spark, f"{output_path}/listings").count() == 12


def test_partitioning_twice_does_not_duplicate_listings(spark, sample_dir, tmp_path):
    leaves_path, partitioned_path, staging_path = (
        str(tmp_path / name) for name in ("leaves", "split", "staged")
    )
    records.write_records(
        read_table(spark, sample_dir, "leaf_category_feed"), leaves_path
    )
    for _ in range(2):
        stages.partition_records(spark, leaves_path, partitioned_path)
    pages_df = fetches.filter_usable_fetches(read_table(spark, sample_dir, "fetch_log"))
    stages.crawl_listings(pages_df, partitioned_path, staging_path)
    expected = [row[1:] for row in ReferenceCrawl(sample_dir).crawl_listings()]
    assert_same_rows(
        records.read_listings(spark, staging_path).drop("file_path", "batch"), expected
    )


@pytest.mark.parametrize("command", ["partition", "partition-arrays"])
def test_partitioning_by_arbitrary_key_preserves_all_fields(
    spark, tmp_path, capsys, command
):
    input_records = [
        {
            "a.region": "North ",
            "deep": {"list": [1.5, None, "x\ny"]},
            "gone": None,
            "record": 1,
        },
        {"a.region": 12345678.5, "A.Region": "other"},
        {"a.region": None},
        {"A.Region": "other"},
    ]
    (tmp_path / "in.json").write_text(json.dumps(input_records, indent=2))
    key_args = ["--key", "a.region"] if command == "partition" else ["a.region"]
    cli.main([command, str(tmp_path / "in.json"), str(tmp_path / "out"), *key_args])
    assert {
        Path(path).name: [
            json.loads(part_file.read_text()) for part_file in Path(path).glob("part-*")
        ]
        for path in capsys.readouterr().out.splitlines()
    } == {
        "a_region_slug=north": input_records[:1],
        "a_region_slug=12345678_5": input_records[1:2],
    }


def test_invalid_array_file_is_reported_in_directory_but_raises_as_single_file(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for name, text in {"_sound.json": '[{"k": ""}]', "bare.json": '{"k": 1}'}.items():
        (tmp_path / "in" / name).write_text(text)
    result = stages.partition_array_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), "k"
    )
    assert rows(result.table.read()) == [('{"k": ""}',)]
    assert rows(result.refused) == [("bare.json", "not_an_array_of_objects")]
    with pytest.raises(ValueError, match="bare.json"):
        stages.partition_array_files(
            spark, f"{tmp_path}/in/bare.json", f"{tmp_path}/other", "k"
        )


def test_rejected_pages_are_counted_by_stage_and_reason(spark, log):
    targets_df = create_df(
        spark,
        [(f"{BASE_URL}{path}",) for path in ("bare", "bare#again", "hand")],
        TARGETS,
    )
    sub_categories_df = create_df(
        spark, [("Tools", "Hand", f"{BASE_URL}bare")], SUB_CATEGORIES
    )
    rejects_df = crawl_reports.find_page_rejects(
        targets_df, sub_categories_df, fetches.filter_usable_fetches(log)
    )
    _, totals = stages.report_page_rejects(rejects_df)
    assert totals == {
        (1, "no_container"): 1,
        (1, "no_heading"): 1,
        (2, "no_state_script"): 1,
    }


def test_clean_staged_files_counts_unreadable_lines_and_unpriced_records(
    spark, tmp_path
):
    # Synthetic staging file containing a log line and a truncated final record.
    lines = [
        "[",
        '{"product": "Saw", "price": 80.50},',
        "WARNING",
        '{"price": "Ask"},',
        '{"prod',
    ]
    (tmp_path / "_saws.json").write_text("\n".join(lines))
    result = catalog.clean_staged_files(spark, str(tmp_path / "_saws.json"))
    assert (result.unreadable_lines, result.unpriced_records) == (2, 1)
    assert rows(spark.table("products")) == [(None, None, "Saw", 80.5, None, "", 0)]


def test_price_history_with_late_arriving_data_matches_full_rebuild(spark, tmp_path):
    initial_rows = [
        make_listing_row(week=0),
        make_listing_row(week=1),
        make_listing_row(week=3),
        make_listing_row(url="/other"),
    ]
    late_rows = [
        make_listing_row(week=2, price="90"),
        make_listing_row(week=0, price="80"),
        make_listing_row(week=1, price="120"),
    ]
    for batch in (initial_rows, late_rows, late_rows):
        incremental_df = history.update_price_history(
            raw_listings(spark, batch), str(tmp_path / "merged")
        )
    rebuilt_df = history.update_price_history(
        raw_listings(spark, initial_rows + late_rows), str(tmp_path / "whole")
    )
    assert_same_rows(incremental_df, rebuilt_df)
    assert [row[4] for row in rows(incremental_df)] == [80, 100, 90, 100, 100]


def test_stores_one_body_per_page_version(spark, tmp_path):
    bodies = ["a", "a", None, "", "a"]
    fetch_log_df = fetch_log(
        spark, [("/p", 50 * i, 200, body) for i, body in enumerate(bodies)]
    )
    versions_df = history.store_page_versions(
        fetch_log_df.union(fetch_log_df), str(tmp_path)
    )
    assert rows(versions_df.select("version_no", "fetches", "html")) == [
        (1, 2, "a"),
        (2, 2, None),
        (3, 1, "a"),
    ]


def test_product_sketches_merge_across_updates(spark, tmp_path):
    for urls in ("ab", "bc"):
        listings_df = raw_listings(spark, [make_listing_row(url=url) for url in urls])
        estimates_df = history.update_product_sketches(listings_df, str(tmp_path))
    assert {product_count for *_, product_count in rows(estimates_df)} == {3}


def test_read_seeds_strips_whitespace_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "targets.txt").write_text("a\r\n\n\xa0a\t\n \nb", "utf-8")
    assert rows(records.read_seeds(spark, str(tmp_path / "targets.txt"))) == [
        ("a",),
        ("a",),
        ("b",),
    ]
