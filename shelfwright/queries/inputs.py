"""Query settings, and helpers that load tables and write them as input files for jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwright.session import apply_defaults, scratch_path
from shelfwright.sources.files import unpack_files
from shelfwright.sources.records import write_records
from shelfwright.sources.tables import read_table

BASE_URL = "https://dir.market.example/kinds/"
CACHE_AS_OF = datetime(2025, 6, 25, 3, 30, tzinfo=UTC)


def load_input_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the library's default session settings and read a query's input table."""
    return read_table(apply_defaults(spark), data_dir, table_name)


def write_scratch_text(lines: DataFrame) -> str:
    """Write a table of lines as text into scratch space and return the path."""
    path = scratch_path(lines.sparkSession, "lines")
    lines.write.text(path)
    return path


def write_scratch_json(records: DataFrame) -> str:
    """Write a table as JSON Lines into scratch space and return the path."""
    path = scratch_path(records.sparkSession, "records")
    write_records(records, path)
    return path


def unpack_to_scratch(archive: DataFrame) -> str:
    """Unpack a table of files into scratch space and return the directory path."""
    path = scratch_path(archive.sparkSession, "files")
    unpack_files(archive, path)
    return path
