"""Which upload of each path a maintained table has applied, and what is newer.

Maintained tables (the current-corpus snapshot, the incremental word count)
remember, per path, the ``loaded_at`` of the upload they hold. On each run
only uploads newer than that are read; an upload older than the held one is
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_SCHEMA = "path string, loaded_at timestamp_ntz"


def empty_held(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HELD_SCHEMA)


def newer_uploads(uploads: DataFrame, held: DataFrame) -> DataFrame:
    """Per path, the newest offered upload when it is newer than the held one.

    Returns ``(path, loaded_at, held_loaded_at)``; ``held_loaded_at`` is NULL
    for a path seen for the first time.
    """
    offered = uploads.groupBy("path").agg(F.max("loaded_at").alias("loaded_at"))
    h = held.select("path", F.col("loaded_at").alias("held_loaded_at"))
    return offered.join(h, "path", "left").where(
        F.col("held_loaded_at").isNull() | (F.col("loaded_at") > F.col("held_loaded_at"))
    )


def rows_of(uploads: DataFrame, versions: DataFrame, loaded_at: str = "loaded_at") -> DataFrame:
    """The distinct upload rows of the given ``(path, <loaded_at>)`` versions.

    The versions' first and last time stand in the filter as literals, so a scan of Parquet files skips
    the row groups of other times; ``versions`` should be a small written table.
    """
    first, last = versions.agg(F.min(loaded_at), F.max(loaded_at)).first()
    if first is None:
        return uploads.limit(0)
    v = versions.select(F.col("path").alias("_path"), F.col(loaded_at).alias("_version"))
    near = uploads.where(F.col("loaded_at").between(F.lit(first), F.lit(last)))
    return near.join(v, F.expr("path = _path and loaded_at = _version"), "left_semi").distinct()


def updated_held(held: DataFrame, newer: DataFrame) -> DataFrame:
    """The held versions after applying ``newer``."""
    kept = held.join(newer.select("path"), "path", "left_anti")
    return kept.unionByName(newer.select("path", "loaded_at"))
