"""I/O for files passed between crawl stages: target lists, stage records and staged listings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shelfwright.functions import json_text
from shelfwright.functions.text import remove_suffix, strip
from shelfwright.operators.shapes import unnest
from shelfwright.schemas import LISTINGS
from shelfwright.sources.files import StagedFiles
from shelfwright.sources.versions import JSON_OPTIONS

_MALFORMED_FILE_MESSAGE = " is neither JSON Lines nor one JSON array of objects"


class ArrayReadResult(NamedTuple):
    """Records from valid files, plus the ``file_path`` and ``reason`` for each rejected file."""

    records: DataFrame
    refused: DataFrame


def read_target_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a target file verbatim into ``category_url``."""
    lines_df = StagedFiles(spark, path).load(spark.read.format("text"))
    return lines_df.select(F.col("value").alias("category_url"))


def read_seeds(spark: SparkSession, path: str) -> DataFrame:
    """Read trimmed URLs from a target file, skipping blank lines. Duplicates are kept."""
    urls_df = read_target_lines(spark, path).select(
        strip("category_url").alias("category_url")
    )
    return urls_df.filter(F.col("category_url") != "")


def write_records(df: DataFrame, path: str) -> None:
    """Append records to a folder as UTF-8 JSON Lines, a format that is safe to append to."""
    df.write.options(**JSON_OPTIONS).json(path, mode="append")


def read_records(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Read a stage's records from files that each contain JSON Lines or a single JSON array.

    Without a ``schema``, each ``record`` is returned as raw JSON with all its fields. A missing
    path raises immediately, and a malformed file fails the job that evaluates the result.
    """
    files = StagedFiles(spark, path)
    for name, size in files.sizes.items():
        # Allow empty part files, which Spark writes when it has no rows to output.
        if not size and not name.rpartition("/")[2].startswith("part-"):
            raise ValueError(name + _MALFORMED_FILE_MESSAGE)
    non_jsonl_names = _find_non_jsonl_files(spark, files)
    jsonl_files = files.only(files.sizes.keys() - non_jsonl_names)
    if schema is None:
        records_df = jsonl_files.load(spark.read.format("text")).select(
            strip("value").alias("record")
        )
        records_df = records_df.filter(F.col("record") != "")
    else:
        reader = spark.read.format("json").schema(schema).options(**JSON_OPTIONS)
        records_df = jsonl_files.load(reader).select(*schema.names)
    if not non_jsonl_names:
        return records_df
    malformed_error = F.raise_error(
        F.concat("file_path", F.lit(_MALFORMED_FILE_MESSAGE))
    )
    arrays_df = _load_json_array_files(spark, files.only(non_jsonl_names), schema)
    return records_df.union(
        arrays_df.select(F.inline(F.coalesce("records", malformed_error)))
    )


def read_array_files(
    spark: SparkSession, source: str | StagedFiles, schema: StructType | None
) -> ArrayReadResult:
    """Read files that each contain one JSON array of objects, rejecting any other file entirely.

    The rejection reason is ``empty``, ``invalid_json`` or ``not_an_array_of_objects``. Without a
    ``schema``, each ``record`` is returned as raw JSON with all its fields.
    """
    files = StagedFiles(spark, source) if isinstance(source, str) else source
    arrays_df = _load_json_array_files(spark, files, schema)
    text = F.col("text")
    reason = (
        F.when(text == "", "empty")
        .when(~json_text.is_json(text), "invalid_json")
        .otherwise("not_an_array_of_objects")
    )
    rejected_df = arrays_df.filter(F.col("records").isNull()).select(
        "file_path", reason.alias("reason")
    )
    empty_files_df = files.only(
        name for name, size in files.sizes.items() if not size
    ).paths()
    return ArrayReadResult(
        records=unnest(arrays_df.drop("text"), "records"),
        refused=rejected_df.union(empty_files_df.withColumn("reason", F.lit("empty"))),
    )


def parse_lines(lines_df: DataFrame, field_names: list[str]) -> DataFrame:
    """Parse each line's ``value``, replacing it with ``records`` and an ``unreadable`` flag."""
    line = F.col("line")
    has_no_records = F.zeroifnull(F.array_size("records")) == 0
    return (
        lines_df.withColumn("line", strip("value"))
        .withColumn("line", strip(remove_suffix(line, ",")))
        .withColumn("is_flat", json_text.is_flat_object(line))
        .withColumn(
            "records", json_text.parse_line_records(line, F.col("is_flat"), field_names)
        )
        .withColumn("unreadable", has_no_records & F.col("value").rlike(r"[^\[\], \t]"))
        .drop("value", "line", "is_flat")
    )


def batch_name() -> Column:
    """Derive the batch name from ``file_path``: the file name without its ``.json`` suffix."""
    return remove_suffix(_file_name(), ".json").alias("batch")


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read staged listing files as one row per line, with ``records`` and an ``unreadable`` flag.

    Reading by line recovers complete records from truncated or concatenated files and lets Spark
    split large files.
    """
    return _load_listing_lines(spark, StagedFiles(spark, path))


def explode_listing_records(lines_df: DataFrame) -> DataFrame:
    """Explode ``read_listing_lines`` output to one row per record, with its file path and batch."""
    return unnest(lines_df.select("file_path", batch_name(), "records"), "records")


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read all staged listing files into one DataFrame. Duplicates are kept."""
    return explode_listing_records(read_listing_lines(spark, path))


def audit_listing_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the record count, unreadable line count and verdict for each staged listing file."""
    files = StagedFiles(spark, path)
    lines_df = _load_listing_lines(spark, files).select(
        "file_path", F.array_size("records").alias("records"), "unreadable"
    )
    has_records = F.col("records") > 0
    has_bad_lines = F.col("bad_lines") > 0
    verdict = (
        F.when(has_records & has_bad_lines, "damaged")
        .when(has_records, "clean")
        .when(has_bad_lines, "unreadable")
        .otherwise("empty")
    )
    return (
        lines_df.unionByName(files.paths(), allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            F.zeroifnull(F.sum("records")).alias("records"),
            F.count_if("unreadable").alias("bad_lines"),
        )
        .withColumns({"verdict": verdict, "hidden_name": _file_name().rlike("^[_.]")})
    )


def _find_non_jsonl_files(spark: SparkSession, files: StagedFiles) -> set[str]:
    """Find files with only blank lines, or a non-blank line that is not exactly one JSON object."""
    lines_df = files.load(spark.read.format("text")).withColumn("line", strip("value"))
    line = F.col("line")
    is_jsonl = F.bool_and(F.when(line != "", json_text.is_object(line))).alias(
        "is_sound"
    )
    non_jsonl_df = (
        lines_df.groupBy("file_path")
        .agg(is_jsonl)
        .filter(~F.col("is_sound").eqNullSafe(True))
    )
    return set(non_jsonl_df.toArrow()["file_path"].to_pylist())


def _load_json_array_files(
    spark: SparkSession, files: StagedFiles, schema: StructType | None
) -> DataFrame:
    text_df = files.load(spark.read.format("text").option("wholetext", "true"))
    text = F.col("text")
    text_df = text_df.select("file_path", strip("value").alias("text"))
    if schema is not None:
        records = json_text.parse_array_records(text, schema.names).cast(
            ArrayType(schema)
        )
        return text_df.withColumn("records", records)
    record_structs = F.transform(
        "records", lambda record: F.struct(record.alias("record"))
    )
    return text_df.withColumn(
        "records", json_text.split_array_objects(text)
    ).withColumn("records", record_structs)


def _load_listing_lines(spark: SparkSession, files: StagedFiles) -> DataFrame:
    return parse_lines(files.load(spark.read.format("text")), LISTINGS.names)


def _file_name() -> Column:
    return F.substring_index("file_path", "/", -1)
