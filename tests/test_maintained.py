"""Maintained tables equal a full recount after every run, and re-runs change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from conftest import assert_same_rows, tables_dir
from wordloom.operators.frequency import word_count
from wordloom.sources.current import current_lines, current_rows
from wordloom.sources.tables import read_table
from wordloom.tables.incremental import refresh_word_count
from wordloom.tables.snapshot import read_snapshot, refresh_snapshot
from wordloom.tables.versions import rows_of

SCALE = "sf0.001"


def _cuts(raw):
    times = sorted(r[0] for r in raw.select("loaded_at").distinct().collect())
    return [times[len(times) // 3], times[2 * len(times) // 3], times[-1], times[-1]]


def test_runs_in_steps_match_a_full_recount(spark, scratch_dir):
    raw = read_table(spark, tables_dir(SCALE), "corpus_lines")
    snap_root = os.path.join(scratch_dir, "snapshot")
    count_root = os.path.join(scratch_dir, "counts")
    for cut in _cuts(raw):
        arrived = raw.where(F.col("loaded_at") <= cut)
        snap = refresh_snapshot(spark, arrived, snap_root, buckets=8)
        assert_same_rows(snap.collect(), current_rows(arrived).select(*snap.columns).collect())
        counts = refresh_word_count(spark, arrived, count_root)
        assert_same_rows(counts.collect(), word_count(current_lines(arrived)).collect())


def test_older_upload_is_ignored(spark, scratch_dir):
    rows = [("/d/a.txt", 0, "new words", "2026-03-02 00:00:00", 2), ("/d/a.txt", 0, "old words", "2026-03-01 00:00:00", 1)]
    df = spark.createDataFrame(rows, "path string, line_offset long, line string, loaded_at string, load_id long")
    df = df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    root = os.path.join(scratch_dir, "counts")
    refresh_word_count(spark, df.where(F.col("load_id") == 2), root)
    got = refresh_word_count(spark, df, root)
    assert sorted(map(tuple, got.collect())) == [("new", 1), ("words", 1)]


def test_operators_over_the_snapshot_match_the_jobs(spark, scratch_dir):
    from wordloom.jobs import corpus
    from wordloom.operators import frequency, perfile

    folder = tables_dir(SCALE)
    root = os.path.join(scratch_dir, "snapshot")
    refresh_snapshot(spark, read_table(spark, folder, "corpus_lines"), root, buckets=8)
    current = read_snapshot(spark, root)
    assert_same_rows(frequency.word_count(current).collect(), corpus.word_count(spark, folder).collect())
    assert_same_rows(perfile.file_statistics(current).collect(), corpus.file_statistics(spark, folder).collect())


def test_a_refresh_stopped_at_any_write_is_done_again(spark, scratch_dir, monkeypatch):
    raw = read_table(spark, tables_dir(SCALE), "corpus_lines")
    first = raw.where(F.col("loaded_at") <= _cuts(raw)[0])
    write = DataFrameWriter.parquet
    for step in range(1, 6):
        root = os.path.join(scratch_dir, f"snapshot{step}")
        before = refresh_snapshot(spark, first, root, buckets=8).collect()
        left = iter(range(step - 1))

        def stopping(self, path, *args, **options):
            if path.startswith(root) and next(left, None) is None:
                raise InterruptedError
            write(self, path, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", stopping)
            with pytest.raises(InterruptedError):
                refresh_snapshot(spark, raw, root)
        assert_same_rows(read_snapshot(spark, root).collect(), before)
        snap = refresh_snapshot(spark, raw, root)
        assert_same_rows(snap.collect(), current_rows(raw).select(*snap.columns).collect())


def test_only_the_times_of_new_uploads_are_read(spark, scratch_dir):
    raw = read_table(spark, tables_dir(SCALE), "corpus_lines")
    newest = raw.groupBy("path").agg(F.max("loaded_at").alias("loaded_at")).orderBy(F.desc("loaded_at")).limit(1)
    newest.write.parquet(os.path.join(scratch_dir, "newest"))
    rows = rows_of(raw, spark.read.parquet(os.path.join(scratch_dir, "newest")))
    assert "GreaterThanOrEqual(loaded_at" in rows._jdf.queryExecution().toString()
