"""Tests for streaming jobs covering late data, duplicates, restarts and replays."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfwright.plans.catalog import clean_staged_files
from shelfwright.schemas import build_schema
from shelfwright.sources.files import unpack_files
from shelfwright.sources.tables import read_table
from shelfwright.sources.versions import VersionedTable
from shelfwright.streaming import listings, monitors, pages
from shelfwright.streaming.inbox import Inbox
from shelfwright.streaming.upserts import UpsertTable
from tests.compare import rows
from tests.frames import NOON, fetch_log, create_df


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def remove_last_commit(output_dir) -> None:
    """Simulate a crash between a micro-batch's writes and its checkpoint commit."""
    last_commit = max((output_dir / "progress" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "after_first", "after_all"),
    [
        (
            pages.keep_page_store,
            [("/a", 2, "/a", at(600), "newer")],
            [("/a", 2, "/a", at(600), "newer"), ("/b", 12, "/b", at(901), "")],
        ),
        (
            monitors.keep_block_rates,
            [
                ("", at(-300), 1, 0, 1, 0, 1.0),
                ("", at(0), 2, 0, 1, 1, 0.5),
                ("", at(600), 1, 1, 0, 0, 0.0),
            ],
            [
                ("", at(-300), 2, 0, 2, 0, 1.0),
                ("", at(0), 3, 1, 1, 1, 1 / 3),
                ("", at(600), 1, 1, 0, 0, 0.0),
                ("", at(900), 1, 1, 0, 0, 0.0),
            ],
        ),
        (
            monitors.keep_ban_recoveries,
            [(1, "/a", at(-1), 2, at(600)), (3, "/b", at(0), None, None)],
            [
                (1, "/a", at(-1), 11, at(5)),
                (3, "/b", at(0), None, None),
                (13, "/c", at(-9), None, None),
            ],
        ),
        (
            monitors.keep_retry_queue,
            [("/b", 1, 5, "blocked", at(60)), ("/c", 1, 5, "retryable", at(0))],
            [("/c", 2, 4, "retryable", at(0))],
        ),
    ],
)
def test_late_duplicate_and_replayed_fetches_are_counted_once(
    spark, tmp_path, job, after_first, after_all
):
    initial_fetches = [
        ("/a", -1, 429, None),
        ("/a", 600, 200, "newer"),
        ("/b", 0, 403, ""),
        ("/c", 0, 503, ""),
    ]
    late_fetches = [
        ("/a#top", 5, 200, "older"),
        ("/b", 901, 200, ""),
        ("/c", -9, 429, ""),
    ]
    inbox = Inbox(spark, str(tmp_path / "inbox"), "parquet")
    output_dir = tmp_path / "output"
    fetch_log(spark, initial_fetches).write.parquet(f"{inbox.path}/1")
    assert rows(job(inbox, str(output_dir))) == after_first
    remove_last_commit(output_dir)
    fetch_log(spark, initial_fetches).union(
        fetch_log(spark, late_fetches, 11)
    ).write.parquet(f"{inbox.path}/2")
    assert rows(job(inbox, str(output_dir))) == after_all


def test_ingestion_reads_each_file_once_and_merges_tags_across_files(spark, tmp_path):
    def write_staging_file(name: str, leaf_category: str) -> None:
        # Synthetic staging file with a truncated second record.
        record = f'{{"sub_sub_category": "{leaf_category}", "product": "Saw", "price": 12345678.5}}'
        (tmp_path / "inbox" / name).write_text(f'[\n{record},\n{{"price": "5", "prod')

    (tmp_path / "inbox").mkdir()
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "output")
    write_staging_file("1.json", "bow")
    listings.ingest_listings(inbox, output_dir)
    write_staging_file("1.json", "read twice")
    write_staging_file("2.json", "Zinc")
    expected = [(None, None, "Saw", 12345678.5, None, "Zinc, bow", 2)]
    assert rows(listings.ingest_listings(inbox, output_dir)) == expected
    written_files = sorted((tmp_path / "output").rglob("*.parquet"))
    assert rows(listings.ingest_listings(inbox, output_dir)) == expected
    assert sorted((tmp_path / "output").rglob("*.parquet")) == written_files


def test_backlog_is_split_into_micro_batches_and_only_tmp_files_are_skipped(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for name, seconds in {
        "a.json": 2,
        "b.json": 1,
        "_c.json": 3,
        "d.json.tmp": 4,
    }.items():
        record = {
            "scraped_at": at(seconds).isoformat(),
            "price": str(seconds),
            "url": "/h",
        }
        (tmp_path / "inbox" / name).write_text(json.dumps(record))
    inbox = Inbox(spark, str(tmp_path / "inbox"), max_bytes=1)
    output_dir = str(tmp_path / "output")
    assert rows(listings.keep_current_prices(inbox, output_dir)) == [
        ("/h", None, 3.0, at(1), at(3))
    ]
    assert len(listings.price_table(spark, output_dir).stored.versions()) == 3
    (tmp_path / "inbox" / "d.json.tmp").rename(tmp_path / "inbox" / "d.json")
    assert rows(listings.keep_current_prices(inbox, output_dir)) == [
        ("/h", None, 4.0, at(1), at(4))
    ]


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir"])
def test_streaming_ingestion_matches_batch_cleaning(spark, tmp_path, request, folder):
    files_df = read_table(spark, request.getfixturevalue(folder), "listing_files")
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "output")
    for bucket in (0, 1):
        unpack_files(
            files_df.filter(F.pmod(F.hash("file_path"), 2) == bucket),
            f"{inbox.path}/{bucket}",
        )
        streamed_df = listings.ingest_listings(inbox, output_dir)
    assert (
        rows(streamed_df) == rows(clean_staged_files(spark, inbox.path).products) != []
    )


def test_stream_reads_hidden_files_and_committed_versions_once(spark, tmp_path):
    schema, consumed_rows = build_schema("key"), []
    table = VersionedTable(
        spark, str(tmp_path / "inbox" / "table"), schema, file_format="json"
    )

    def consume() -> list[tuple]:
        inbox = Inbox(spark, str(tmp_path / "inbox"))
        inbox.consume(
            schema,
            str(tmp_path / "output"),
            lambda batch_df: consumed_rows.extend(rows(batch_df)),
        )
        return sorted(consumed_rows)

    for key in ("superseded", "current"):
        table.replace(create_df(spark, [(key,)], schema))
    success_marker = (
        tmp_path
        / "inbox/table"
        / table.append(create_df(spark, [("late",)], schema))
        / "_SUCCESS"
    )
    success_marker.unlink()
    (tmp_path / "inbox" / "_.json").write_text('{"key": "hidden"}')
    assert consume() == [("current",), ("hidden",)]
    success_marker.touch()
    assert consume() == consume() == [("current",), ("hidden",), ("late",)]


def test_retry_queue_upserts_only_urls_in_micro_batch(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), "parquet")
    output_dir = str(tmp_path / "output")
    fetch_log(spark, [(f"/{n}", 0, 503, "") for n in range(50)]).write.parquet(
        f"{inbox.path}/1"
    )
    assert monitors.keep_retry_queue(inbox, output_dir).count() == 50
    fetch_log(spark, [("/7", 9, 200, "")], 99).write.parquet(f"{inbox.path}/2")
    assert monitors.keep_retry_queue(inbox, output_dir).count() == 49
    table = monitors.retry_queue_table(spark, output_dir).stored
    assert [row[:2] for row in rows(table.read_version(table.versions()[-1]))] == [
        ("/7", None)
    ]


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), "parquet")
    output_dir = str(tmp_path / "output")
    fetch_log(spark, [("/a", 0, 200, "")]).write.parquet(f"{inbox.path}/1")
    pages.keep_page_store(inbox, output_dir)
    fetch_log(spark, [("/b", 0, 200, "")], 2).write.parquet(f"{inbox.path}/2")
    for path in (tmp_path / "inbox" / "2").iterdir():
        os.utime(path, (NOON.timestamp() - 10**8,) * 2)
    assert rows(pages.keep_page_store(inbox, output_dir).select("url")) == [
        ("/a",),
        ("/b",),
    ]


def test_job_with_trigger_interval_keeps_running_and_allows_concurrent_reads(
    spark, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), "parquet", interval="1 second")
    table = pages.page_table(spark, str(tmp_path / "output"))
    (tmp_path / "inbox").mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(pages.keep_page_store, inbox, str(tmp_path / "output"))
        try:
            fetch_log(spark, [("/a", 0, 200, "")]).write.parquet(f"{inbox.path}/1")
            deadline = time.monotonic() + 60
            while not table.stored.versions() and time.monotonic() < deadline:
                time.sleep(0.2)
            assert table.read().count() == 1 and future.running()
        finally:
            for query in spark.streams.active:
                query.stop()


def test_compaction_preserves_merged_rows(spark, tmp_path):
    schema = build_schema("key", "value")
    table = UpsertTable(
        VersionedTable(spark, str(tmp_path), schema),
        lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
        compact_after=2,
    )
    for row in [("a", "2"), ("b", "1"), ("a", "1"), ("b", "3")]:
        table.upsert(create_df(spark, [row], schema))
    assert rows(table.read()) == [("a", "2"), ("b", "3")]
    assert len(table.stored.versions()) == 2
