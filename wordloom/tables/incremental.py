"""A word-count table kept current as file versions arrive.

The table equals ``word_count`` over the current corpus after every run, but a
run only tokenizes the files that changed: the words of a path's new upload
are added and the words of the upload it replaces are subtracted. A word whose
count drops to zero disappears.

The words of a replaced upload are read back from the upload table, which
keeps every upload of a path; a table that drops replaced uploads needs a
full recount instead.

The counts (one row per word) and the held upload of each path are written
together as a new numbered version and then recorded in an append-only commit
log. Readers use the latest committed version; a run that stops before its
commit leaves no trace, so a re-run applies the same loads exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import ascii_words
from wordloom.tables.versions import HELD_SCHEMA, newer_uploads, rows_of, updated_held

COUNTS_SCHEMA = "word string, n bigint"
COMMIT_SCHEMA = "version bigint"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The number of the latest committed version, or None before the first run."""
    try:
        row = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    v = latest_version(spark, root)
    if v is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/v={v}/counts")


def _held(spark: SparkSession, root: str, v: int | None) -> DataFrame:
    if v is None:
        return spark.createDataFrame([], HELD_SCHEMA)
    return spark.read.schema(HELD_SCHEMA).parquet(f"{root}/v={v}/held")


def _word_deltas(rows: DataFrame, sign: int) -> DataFrame:
    return rows.select(F.explode(ascii_words("line")).alias("word"), F.lit(sign).cast("long").alias("d"))


def refresh_word_count(spark: SparkSession, uploads: DataFrame, root: str) -> DataFrame:
    """Apply the uploads newer than the held ones and return the current counts."""
    v = latest_version(spark, root)
    held = _held(spark, root, v)
    newer = newer_uploads(uploads, held)
    nxt = 0 if v is None else v + 1
    newer.write.mode("overwrite").parquet(f"{root}/v={nxt}/newer")
    newer = spark.read.schema(
        "path string, loaded_at timestamp_ntz, held_loaded_at timestamp_ntz"
    ).parquet(f"{root}/v={nxt}/newer")

    lines = uploads.select("path", "loaded_at", "line_offset", "line")
    added = _word_deltas(rows_of(lines, newer), 1)
    replaced = newer.where(F.col("held_loaded_at").isNotNull())
    removed = _word_deltas(rows_of(lines, replaced, "held_loaded_at"), -1)
    delta = added.unionByName(removed).groupBy("word").agg(F.sum("d").alias("d")).where(F.col("d") != 0)

    old = read_counts(spark, root)
    counts = (
        old.join(delta, "word", "full_outer")
        .select("word", (F.coalesce("n", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("long").alias("n"))
        .where(F.col("n") > 0)
    )
    counts.write.mode("overwrite").parquet(f"{root}/v={nxt}/counts")
    updated_held(held, newer).write.mode("overwrite").parquet(f"{root}/v={nxt}/held")
    spark.createDataFrame([(nxt,)], COMMIT_SCHEMA).write.mode("append").parquet(f"{root}/commits")
    return read_counts(spark, root)
