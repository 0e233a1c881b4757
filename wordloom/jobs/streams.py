"""Streaming jobs run over a folder of tables until they have caught up.

Each function starts its stream on the named table with a fresh state folder
below ``spark.checkpoint.dir``, processes every file present, and returns the
resulting table. To run the same streams continuously or resume a stopped
run, call :mod:`wordloom.streaming.jobs` with a state folder of your own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.session import fresh_folder
from wordloom.sources.tables import ACCESS_LOG_LINES, APP_LOG_LINES, CORPUS_LINES, stream_location
from wordloom.streaming import bursts, jobs


def streaming_log_level_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of application log lines per level, each delivered line once."""
    state = fresh_folder(spark, "streaming_log_level_count")
    return jobs.log_level_count_stream(spark, stream_location(tables_dir, APP_LOG_LINES), state)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ASCII word count over every file version of the corpus as it lands."""
    state = fresh_folder(spark, "streaming_word_count")
    return jobs.word_count_stream(spark, stream_location(tables_dir, CORPUS_LINES), state)


def log_level_count_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-level counts of on-time application log lines."""
    state = fresh_folder(spark, "log_level_count_hourly_stream")
    return jobs.log_level_count_hourly_stream(spark, stream_location(tables_dir, APP_LOG_LINES), state)


def ip_hits_per_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly dotted-quad counts of on-time access log lines."""
    state = fresh_folder(spark, "ip_hits_per_hour_stream")
    return jobs.ip_hits_per_hour_stream(spark, stream_location(tables_dir, ACCESS_LOG_LINES), state)


def request_burst_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which a client address had sent many web requests within an hour."""
    state = fresh_folder(spark, "request_burst_alerts")
    return bursts.request_burst_alerts(spark, stream_location(tables_dir, ACCESS_LOG_LINES), state)
