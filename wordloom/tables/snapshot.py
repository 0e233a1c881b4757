"""The current corpus, kept up to date as new uploads land.

The snapshot is a Parquet table of ``(path, line_offset, line, loaded_at, load_id)``: for each path, the
rows of its latest upload, an exactly repeated row once. It is stored in buckets by a hash of ``path``. A
refresh reads only uploads newer than the held ones and writes only the buckets with a changed path.

Nothing is ever overwritten. A refresh writes the changed buckets to a folder of its own, then a manifest
that names the folder of every bucket and the upload that each path holds, and records the new version in
an append-only commit log last. Readers follow the latest committed manifest. A run that stops at any
point leaves the version before it whole, and the next run does its work again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wordloom.sources.tables import UPLOAD_SCHEMA
from wordloom.tables.versions import HELD_SCHEMA, newer_uploads, rows_of, updated_held

#: A new snapshot gets a bucket for this many rows of its first uploads, and at least LEAST_BUCKETS.
ROWS_PER_BUCKET = 5_000_000
LEAST_BUCKETS = 64
LINE_COLUMNS = ("path", "line_offset", "line", "loaded_at", "load_id")
COMMIT_SCHEMA = "version long, buckets int, folder string"
MANIFEST_SCHEMA = "bucket int, folder string"


def bucket_of(path: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


def _latest(spark: SparkSession, root: str) -> Row | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits").orderBy(F.desc("version")).first()
    except AnalysisException:
        return None


def _manifest(spark: SparkSession, commit: Row | None) -> dict[int, str]:
    """The folder of each bucket that has rows: one small entry per bucket."""
    if commit is None:
        return {}
    return {r.bucket: r.folder for r in spark.read.schema(MANIFEST_SCHEMA).parquet(f"{commit.folder}/manifest").collect()}


def _lines(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    paths = [f"{folder}/lines/bucket={bucket}" for bucket, folder in sorted(folders.items())]
    return spark.read.schema(UPLOAD_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], UPLOAD_SCHEMA)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current corpus held in a snapshot folder."""
    return _lines(spark, _manifest(spark, _latest(spark, root))).select(*LINE_COLUMNS)


def refresh_snapshot(spark: SparkSession, uploads: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Apply every upload newer than the held one of its path; return the snapshot.

    ``buckets`` sets the number of buckets of a new snapshot; later runs keep the stored one.
    """
    commit = _latest(spark, root)
    if commit:
        buckets = commit.buckets
        held = spark.read.schema(HELD_SCHEMA).parquet(f"{commit.folder}/held")
    else:
        buckets = buckets or max(LEAST_BUCKETS, uploads.count() // ROWS_PER_BUCKET)
        held = spark.createDataFrame([], HELD_SCHEMA)
    folder = f"{root}/versions/{uuid.uuid4().hex}"
    newer_uploads(uploads, held).write.parquet(f"{folder}/newer")
    newer = spark.read.parquet(f"{folder}/newer")
    touched = [r[0] for r in newer.select(bucket_of("path", buckets)).distinct().collect()]  # at most one per bucket
    if not touched:
        return read_snapshot(spark, root)

    old = _manifest(spark, commit)
    kept = _lines(spark, {b: old[b] for b in touched if b in old}).join(newer.select("path"), "path", "left_anti")
    lines = kept.select(*LINE_COLUMNS).unionByName(rows_of(uploads.select(*LINE_COLUMNS), newer))
    # Rebalancing lets adaptive execution write about one file per bucket and split one with a hot path.
    lines = lines.withColumn("bucket", bucket_of("path", buckets)).hint("rebalance", "bucket")
    lines.write.partitionBy("bucket").parquet(f"{folder}/lines")
    updated_held(held, newer).write.parquet(f"{folder}/held")
    entries = list({**old, **{bucket: folder for bucket in touched}}.items())
    spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/manifest")
    version = (commit.version if commit else 0) + 1
    spark.createDataFrame([(version, buckets, folder)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return read_snapshot(spark, root)
