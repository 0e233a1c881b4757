"""Burst alerts against a pass over each address's requests, for any cut of the stream."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from wordloom.jobs import logs, streams
from wordloom.sources.tables import ACCESS_LOG_SCHEMA
from wordloom.streaming.bursts import request_burst_alerts

HOUR = timedelta(hours=1)


def _expected(rows, least=5, length=HOUR):
    times = defaultdict(list)
    for r in {(r.path, r.line_offset): r for r in rows}.values():
        ip = re.search(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", r.line)
        if ip and r.logged_at and r.received_at - r.logged_at <= 2 * HOUR:
            times[ip[0]].append(r.logged_at)
    alerts = []
    for ip, made in times.items():
        last = datetime.min
        for t in sorted(set(made)):
            requests = sum(t - length < u <= t for u in made)
            if requests >= least and last <= t - length:
                alerts.append((ip, t, requests))
                last = t
    return sorted(alerts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_of_the_whole_table(spark, scale):
    expected = _expected(logs.access_log(spark, tables_dir(scale)).collect())
    assert expected and sorted(map(tuple, streams.request_burst_alerts(spark, tables_dir(scale)).collect())) == expected


def _requests():
    """Made-up requests over two days: two busy addresses, one that stops and starts, repeats and late lines."""
    start, rows = datetime(2026, 3, 1), []
    for i in range(900):
        at = start + timedelta(seconds=i * 190 + i * i % 97)
        ip = ("10.0.0.1", "10.0.0.2", "10.0.0.3")[i % 3 if i // 60 % 4 else 0]
        delay = timedelta(minutes=i * 37 % 130)
        rows.append(("/a.log", i, f"{ip} GET /", "edge", None if i % 50 == 7 else at, at + delay))
    rows += rows[100:200:9]
    return sorted(rows, key=lambda row: row[5])


@pytest.mark.parametrize("cuts", [[450], [100, 101, 130, 500, 777]])
def test_cuts_and_restarts_change_nothing(spark, scratch_dir, cuts):
    rows = spark.createDataFrame(_requests(), ACCESS_LOG_SCHEMA).collect()
    given = set()
    for i, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[start:end], ACCESS_LOG_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/source/part={i}")
        found = sorted(map(tuple, request_burst_alerts(spark, f"{scratch_dir}/source", f"{scratch_dir}/state", files_per_batch=1).collect()))
        assert found == _expected(rows[:end])
        now = [tuple(r)[:3] for r in spark.read.parquet(f"{scratch_dir}/state/alerts/batches").collect()]
        assert given <= set(now) <= set(found) and len(now) == len(set(now))
        given = set(now)
    assert given
    late = spark.read.parquet(f"{scratch_dir}/state/late/batches")
    is_late = F.col("logged_at").isNull() | (F.col("received_at") - F.col("logged_at") > F.expr("INTERVAL 2 hours"))
    assert late.count() == spark.createDataFrame(rows, ACCESS_LOG_SCHEMA).distinct().where(is_late).count() > 0


def test_no_alerts_without_requests(spark, scratch_dir):
    spark.createDataFrame([], ACCESS_LOG_SCHEMA).write.parquet(f"{scratch_dir}/source")
    assert request_burst_alerts(spark, f"{scratch_dir}/source", f"{scratch_dir}/state").count() == 0
