"""Readers for the raw line tables the jobs consume.

Each table holds one row per line of a file, with the file's path and the
line's starting byte offset:

- ``corpus_lines`` and the CSV tables ``reading_lines`` and ``salary_lines``
  are folders that receive file uploads: ``(path, line_offset, line,
  loaded_at, load_id)``. A path may be uploaded again; its latest upload is
  its current content.
- ``app_log_lines`` and ``access_log_lines`` are log streams in arrival
  order, where a line may be delivered more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_LINES = "corpus_lines"
READING_LINES = "reading_lines"
SALARY_LINES = "salary_lines"
APP_LOG_LINES = "app_log_lines"
ACCESS_LOG_LINES = "access_log_lines"

UPLOAD_SCHEMA = "path string, line_offset bigint, line string, loaded_at timestamp_ntz, load_id bigint"
APP_LOG_SCHEMA = (
    "path string, line_offset bigint, line string, service string, host string, "
    "logged_at timestamp_ntz, received_at timestamp_ntz"
)
ACCESS_LOG_SCHEMA = (
    "path string, line_offset bigint, line string, server string, "
    "logged_at timestamp_ntz, received_at timestamp_ntz"
)

SCHEMAS = {
    CORPUS_LINES: UPLOAD_SCHEMA,
    READING_LINES: UPLOAD_SCHEMA,
    SALARY_LINES: UPLOAD_SCHEMA,
    APP_LOG_LINES: APP_LOG_SCHEMA,
    ACCESS_LOG_LINES: ACCESS_LOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_location(tables_dir: str, name: str) -> str:
    return exact_glob(table_path(tables_dir, name))


def exact_glob(path: str) -> str:
    """A glob that matches just this path, a single file or a folder of them.

    Spark's file stream source takes a folder or a glob, not a single file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
