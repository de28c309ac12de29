"""Tests for readers and writers. All corrupt files and failures are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwright import session
from shelfwright.schemas import PRODUCTS, SUB_CATEGORIES, build_schema
from shelfwright.sources import folders, partitions, records
from shelfwright.sources.files import unpack_files
from shelfwright.sources.tables import read_table
from shelfwright.sources.versions import VersionedTable
from tests.compare import assert_same_rows, rows
from tests.frames import create_df

RECORD = {"category": "दवा", "sub_category": "Hand", "sub_category_url": None}
KEY_VALUE_SCHEMA = build_schema("key", "value")


def with_runtime_failure(df):
    """Return the DataFrame with a filter that raises an error at execution time."""
    return df.filter(
        F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull()
    )


@pytest.mark.parametrize(
    "content", [json.dumps([RECORD] * 2, indent=2), "\n".join([json.dumps(RECORD)] * 2)]
)
@pytest.mark.parametrize("name", ["groups.json", "_new_taps.json"])
def test_read_records_supports_json_arrays_and_json_lines(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_text(content)
    for path in (tmp_path, tmp_path / name):
        assert (
            rows(records.read_records(spark, str(path), SUB_CATEGORIES))
            == [("दवा", "Hand", None)] * 2
        )


@pytest.mark.parametrize(
    "content",
    [
        "[{}][{}]",
        '[{"category": "a"}, {"cat',
        '{"cat',
        "oops",
        "{}{}",
        "{}\n[{}]",
        "",
        "\n",
    ],
)
def test_read_records_fails_on_malformed_file_among_valid_files(
    spark, tmp_path, content
):
    for name, text in {
        "a.json": "{}\n{}",
        "broken.json": content,
        "c.json": "[{}]",
    }.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(Exception, match=r"broken\.json"):
        records.read_records(spark, str(tmp_path), SUB_CATEGORIES).collect()


def test_read_records_reads_directory_with_mixed_json_formats(spark, tmp_path):
    line = json.dumps(RECORD)
    files = {
        "a[1].json": f"[\n{line},\n{line}\n]",
        "part-0.json": f"{line}\n\n{line}\n",
    }
    for name, text in (
        files | {"part-1.json": "", "_b.json": line, "c.json.tmp": "{"}
    ).items():
        (tmp_path / name).write_text(text)
    assert records.read_records(spark, str(tmp_path), SUB_CATEGORIES).count() == 5
    assert rows(records.read_records(spark, str(tmp_path), None)) == [(line,)] * 5


def test_directory_readers_skip_superseded_and_uncommitted_files(spark, tmp_path):
    table = partitions.slug_table(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, "key", "json"
    )
    table.replace(
        create_df(spark, [("a", "superseded"), ("c", "superseded")], KEY_VALUE_SCHEMA)
    )
    table.replace(create_df(spark, [("a", "patched"), ("b", "kept")], KEY_VALUE_SCHEMA))
    table.replace_partitions(create_df(spark, [("a", "new")], KEY_VALUE_SCHEMA))
    uncommitted_dir = (
        tmp_path
        / "table"
        / table.replace(create_df(spark, [("b", "unfinished")], KEY_VALUE_SCHEMA))
    )
    (uncommitted_dir / "_SUCCESS").unlink()
    table.append(create_df(spark, [("a", "added")], KEY_VALUE_SCHEMA))
    expected = [("a", "added"), ("a", "new"), ("b", "kept")]
    assert (
        rows(records.read_records(spark, str(tmp_path), KEY_VALUE_SCHEMA))
        == rows(table.read())
        == expected
    )
    assert records.read_listings(spark, table.path).count() == 3
    with pytest.raises(FileNotFoundError):
        records.read_listings(spark, str(uncommitted_dir / "key_slug=b"))


def test_read_table_does_not_modify_session_config(spark, sample_dir):
    isolated_spark = spark.newSession()
    original_conf = isolated_spark.conf.getAll
    session.materialize(
        read_table(isolated_spark, sample_dir, "target_urls"), "targets"
    )
    assert isolated_spark.conf.getAll == original_conf


def test_only_scratch_tables_can_be_dropped(spark, tmp_path):
    df = session.materialize(spark.range(3), "numbers")
    scratch_file = df.inputFiles()[0]
    session.drop_scratch_tables(df)
    assert not folders.exists(spark, scratch_file)
    with pytest.raises(ValueError):
        folders.remove_scratch(spark, str(tmp_path))


def test_readers_raise_on_missing_path(spark, tmp_path):
    missing_path = str(tmp_path / "missing")
    for reader in (
        records.read_seeds,
        records.read_listings,
        records.audit_listing_files,
    ):
        with pytest.raises(FileNotFoundError):
            reader(spark, missing_path)
    for reader in (records.read_records, records.read_array_files):
        with pytest.raises(FileNotFoundError):
            reader(spark, missing_path, SUB_CATEGORIES)


def test_read_array_files_reports_rejected_files(spark, tmp_path):
    json_array = json.dumps([RECORD])
    invalid_files = {
        "_cut": json_array[:-3],
        "bare": json_array[1:-1],
        "empty": "",
        "mixed": "[{}, 1]",
        "two": json_array * 2,
    }
    for name, content in (
        invalid_files | {"_good": json_array, "none": " []\n"}
    ).items():
        (tmp_path / name).write_text(content)
    result = records.read_array_files(spark, str(tmp_path), SUB_CATEGORIES)
    assert rows(result.records) == [("_good", "दवा", "Hand", None)]
    assert rows(result.refused.select("file_path")) == [
        (name,) for name in invalid_files
    ]


def test_write_records_appends_unescaped_utf8(spark, tmp_path):
    df = create_df(spark, [("दवा", "", None)], SUB_CATEGORIES)
    for _ in range(2):
        records.write_records(df, str(tmp_path))
    assert_same_rows(
        records.read_records(spark, str(tmp_path), SUB_CATEGORIES), df.union(df)
    )
    assert (
        "".join(path.read_text("utf-8") for path in tmp_path.glob("*.json")).count(
            "दवा"
        )
        == 2
    )


def test_unpack_files_prevents_path_traversal_and_overwrite(spark, tmp_path):
    archive_df = create_df(
        spark, [("../up", "a"), ("/abs", "b")], "file_path string, file_text string"
    )
    unpack_files(archive_df, str(tmp_path / "files"))
    assert [path.name for path in tmp_path.iterdir()] == ["files"]
    with pytest.raises(FileExistsError):
        unpack_files(archive_df, str(tmp_path / "files"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert rows(table.read()) == []
    table.replace(create_df(spark, [("a", "1")], KEY_VALUE_SCHEMA))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            with_runtime_failure(
                create_df(spark, [("b", "2")], KEY_VALUE_SCHEMA).repartition(2)
            )
        )
    table.append(create_df(spark, [("c", "3")], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [("a", "1"), ("c", "3")]
    table.replace(table.read().filter("key = 'c'"))
    assert rows(table.read()) == [("c", "3")]
    assert len(table.unused_paths()) == 3 and all(
        Path(path).exists() for path in table.unused_paths()
    )


def test_version_without_success_marker_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(create_df(spark, [("a", "1")], KEY_VALUE_SCHEMA))
    (
        tmp_path
        / table.append(create_df(spark, [("b", "2")], KEY_VALUE_SCHEMA))
        / "_SUCCESS"
    ).unlink()
    assert rows(table.read()) == [("a", "1")]


def test_incompatible_table_layout_raises(spark, tmp_path):
    df = create_df(spark, [("a", "1")], KEY_VALUE_SCHEMA)
    df.write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="part-"):
        VersionedTable(spark, str(tmp_path / "plain"), KEY_VALUE_SCHEMA).read()
    unpartitioned_table = VersionedTable(
        spark, str(tmp_path / "whole"), KEY_VALUE_SCHEMA
    )
    unpartitioned_table.replace(df)
    with pytest.raises(ValueError, match="key_slug"):
        partitions.slug_table(
            spark, unpartitioned_table.path, KEY_VALUE_SCHEMA, "key"
        ).replace_partitions(df)
    assert rows(unpartitioned_table.read()) == [("a", "1")]


def test_partition_column_name_collision_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="key_slug"):
        partitions.slug_table(
            spark, str(tmp_path), build_schema("key", "key_slug"), "key"
        )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_partition_pruning_handles_edge_case_keys(spark, tmp_path, file_format):
    slugs = {
        "A & B": "a_b",
        " a-b ": "a_b",
        "(x)": "_x_",
        "007": "007",
        "7": "7",
        "": "",
    }
    slugs |= {"y" * 300: "y" * 300, "y" * 301: "y" * 301}
    df = create_df(spark, [*slugs.items(), (None, "dropped")], KEY_VALUE_SCHEMA)
    table = partitions.write_partitioned(df, str(tmp_path), "key", file_format)
    assert rows(table.read()) == sorted(slugs.items())
    for path in Path(table.partitions()["7"][0]).glob("part-*"):
        path.write_text("unreadable")
    for slug in set(slugs.values()) - {"7"}:
        expected = [pair for pair in sorted(slugs.items()) if pair[1] == slug]
        assert rows(partitions.read_slug_partition(table, slug)) == expected


def test_require_key_rejects_all_null_or_missing_column(spark):
    for key in ("key", "unknown"):
        with pytest.raises(KeyError):
            partitions.require_key(
                create_df(spark, [(None, "a")], KEY_VALUE_SCHEMA), key
            )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in session.scratch_path(
        spark, "anything"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(session, "_shared_folder", lambda _: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        session.scratch_path(spark, "anything")
