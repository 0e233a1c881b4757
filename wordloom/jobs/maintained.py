"""Jobs that maintain tables across runs, each run in a fresh state folder.

``corpus_snapshot_refresh`` keeps the current corpus; ``incremental_word_count``
keeps word counts current without recounting unchanged files. Both are meant
to be run repeatedly on the same state folder; these entry points start from
an empty one below ``spark.checkpoint.dir``, apply every upload in the table,
and return the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.session import fresh_folder
from wordloom.sources.tables import CORPUS_LINES, read_table
from wordloom.tables.incremental import refresh_word_count
from wordloom.tables.snapshot import refresh_snapshot


def corpus_snapshot_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus table built by a refresh of an empty snapshot."""
    root = fresh_folder(spark, "corpus_snapshot")
    return refresh_snapshot(spark, read_table(spark, tables_dir, CORPUS_LINES), root)


def incremental_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the current corpus, maintained by the incremental refresh."""
    root = fresh_folder(spark, "incremental_word_count")
    return refresh_word_count(spark, read_table(spark, tables_dir, CORPUS_LINES), root)
