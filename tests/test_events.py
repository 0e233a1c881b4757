"""Log events that run over the pieces in which a long file is put in order, and parsed requests."""

from __future__ import annotations

from conftest import assert_same_rows, duck_over, tables_dir
from wordloom import cli
from wordloom.jobs import logs, logs_sql
from wordloom.operators import events


def test_events_run_over_pieces(spark, monkeypatch):
    monkeypatch.setattr(events, "PIECE_BYTES", 150)
    folder = tables_dir("sf0.001")
    expected = duck_over(folder).execute(logs_sql.LOG_EVENT_ASSEMBLY).fetchall()
    assert_same_rows(logs.log_event_assembly(spark, folder).collect(), expected)


def test_requests_and_rejected_lines_are_written(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    cli.run(spark, "parse_access_log_lines", folder, f"{scratch_dir}/out")
    requests = spark.read.parquet(f"{scratch_dir}/out/rejected=false")
    rejected = spark.read.parquet(f"{scratch_dir}/out/rejected=true")
    assert {"client", "method", "target", "status", "bytes"} <= set(requests.columns)
    assert "line" in rejected.columns
    lines = logs.access_log(spark, folder).select("path", "line_offset").distinct().count()
    assert requests.count() + rejected.count() == lines
    assert requests.where("client is null or line is not null").count() == rejected.where("client is not null or line is null").count() == 0
