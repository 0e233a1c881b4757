"""Streams resume from their checkpoint and end equal to the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, tables_dir
from wordloom.jobs import logs
from wordloom.operators.logs import leveled
from wordloom.sources.current import distinct_log_lines
from wordloom.sources.tables import read_table
from wordloom.streaming import jobs

SCALE = "sf0.001"


def test_log_level_stream_resumes_without_double_counting(spark, scratch_dir):
    raw = read_table(spark, tables_dir(SCALE), "app_log_lines")
    cut = raw.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    source = os.path.join(scratch_dir, "source")
    state = os.path.join(scratch_dir, "state")
    raw.where(F.col("received_at") <= cut).coalesce(1).write.parquet(f"{source}/part=1")
    first = jobs.log_level_count_stream(spark, source, state)
    assert first.count() > 0
    # A second delivery of the same files must not change the result.
    raw.where(F.col("received_at") > cut).coalesce(1).write.parquet(f"{source}/part=2")
    jobs.log_level_count_stream(spark, source, state)
    final = jobs.log_level_count_stream(spark, source, state)
    expected = logs.log_level_count(spark, tables_dir(SCALE))
    assert_same_rows(final.collect(), expected.collect())


def test_word_stream_counts_every_version_once(spark, scratch_dir):
    raw = read_table(spark, tables_dir(SCALE), "corpus_lines")
    source = os.path.join(scratch_dir, "source")
    # The table twice over: the copies are exact repeats and count once.
    raw.write.parquet(f"{source}/part=a")
    raw.write.parquet(f"{source}/part=b")
    got = jobs.word_count_stream(spark, source, os.path.join(scratch_dir, "state"))
    versions = raw.select("path", "loaded_at", "line_offset", "line").distinct()
    expected = (
        versions.select(F.explode(F.regexp_extract_all("line", F.lit("[a-zA-Z]+"), 0)).alias("word"))
        .groupBy("word").count()
    )
    assert_same_rows(got.collect(), expected.collect())


def test_hourly_stream_sets_late_rows_aside(spark, scratch_dir):
    folder = tables_dir(SCALE)
    state = os.path.join(scratch_dir, "state")
    counts = jobs.log_level_count_hourly_stream(spark, folder + "/app_log_lines.parquet*", state)
    late_rows = spark.read.parquet(f"{state}/late/batches")
    raw = distinct_log_lines(read_table(spark, folder, "app_log_lines"))
    late = F.col("logged_at").isNull() | (F.col("received_at") - F.col("logged_at") > F.expr("INTERVAL 2 HOURS"))
    assert late_rows.count() == raw.where(late).count()
    on_time_leveled = leveled(raw.where(~late), "path").count()
    assert sum(r["n"] for r in counts.collect()) == on_time_leveled


def _arrival_files(spark, raw, folder, parts=5):
    """Write a log table as several files in arrival order, one per slice of received_at."""
    cuts = raw.agg(F.percentile_approx("received_at", [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = raw
        if bounds[i] is not None:
            part = part.where(F.col("received_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("received_at") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part={i}")


def test_hourly_stream_over_many_micro_batches(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    raw = read_table(spark, folder, "app_log_lines")
    source = os.path.join(scratch_dir, "source")
    _arrival_files(spark, raw, source)
    state = os.path.join(scratch_dir, "state")
    got = jobs.log_level_count_hourly_stream(spark, source, state, files_per_batch=1)
    rows = distinct_log_lines(raw)
    late = F.col("logged_at").isNull() | (F.col("received_at") - F.col("logged_at") > F.expr("INTERVAL 2 HOURS"))
    expected = (
        leveled(rows.where(~late), "logged_at")
        .groupBy(F.date_trunc("hour", "logged_at").alias("window_start"), "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert_same_rows(got.collect(), expected.collect())
    # Hours are given out while the stream runs, each once.
    given = spark.read.parquet(f"{state}/closed/batches")
    assert given.select("batch_id").distinct().count() > 1
    last = raw.agg(F.max("received_at")).first()[0]
    over = F.expr(f"window_start + INTERVAL 3 hours < timestamp_ntz'{last}'")
    assert_same_rows(given.drop("batch_id").collect(), expected.where(over).collect())


def test_level_stream_over_many_micro_batches(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    raw = read_table(spark, folder, "app_log_lines")
    source = os.path.join(scratch_dir, "source")
    _arrival_files(spark, raw, source)
    got = jobs.log_level_count_stream(spark, source, os.path.join(scratch_dir, "state"), files_per_batch=1)
    assert_same_rows(got.collect(), logs.log_level_count(spark, folder).collect())


APP_LOG = "path string, line_offset long, line string, service string, host string, logged_at string, received_at string"


def _log_file(spark, folder, name, rows):
    """Made-up log lines ``(offset, logged_at, received_at)`` as one file of a log table."""
    df = spark.createDataFrame([("/a.log", at, "INFO up", "web", None, logged, arrived) for at, logged, arrived in rows], APP_LOG)
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("logged_at", "received_at")}
    df.withColumns(times).coalesce(1).write.parquet(f"{folder}/part={name}")


def test_no_line_is_lost_to_another_lines_time_stamp(spark, scratch_dir):
    source, state = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "state")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off the full hours of UTC
    try:
        _log_file(spark, source, 1, [(0, "2026-03-05 10:10:00", "2026-03-02 10:10:00")])  # stamped in the future
        jobs.log_level_count_hourly_stream(spark, source, state)
        _log_file(spark, source, 2, [(9, "2026-03-02 10:20:00", "2026-03-02 10:20:01"), (0, "2026-03-05 10:10:00", "2026-03-02 10:10:00")])
        jobs.log_level_count_hourly_stream(spark, source, state)
        _log_file(spark, source, 3, [(18, "2026-02-20 10:59:59.5", "2026-02-20 11:00:00")])  # a file older than a day
        counts = jobs.log_level_count_hourly_stream(spark, source, state)
        assert sorted((str(r.window_start), r.n) for r in counts.collect()) == [
            ("2026-02-20 10:00:00", 1), ("2026-03-02 10:00:00", 1), ("2026-03-05 10:00:00", 1),
        ]
        assert [str(r.window_start) for r in jobs.closed_hours(spark, state, jobs.HOURLY_LEVEL_SCHEMA).collect()] == ["2026-02-20 10:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_replayed_batch_counts_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    _log_file(spark, source, 1, [(0, None, "2026-03-02 10:10:00"), (9, None, "2026-03-02 10:10:00")])
    batch = spark.read.parquet(source)
    for _ in range(2):
        assert jobs.new_lines(batch, 0, "received_at", scratch_dir).count() == 2
    assert jobs.new_lines(batch, 1, "received_at", scratch_dir).count() == 0
