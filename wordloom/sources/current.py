"""The current content of an upload table, and one row per delivered log line.

Upload tables keep every version of every file. The current content of a path
is the set of rows of its latest ``loaded_at``; an exactly repeated row counts
once. Log tables may deliver a line twice; ``(path, line_offset)`` names a
line.

Both reductions need only the key columns, so a job that wants a per-line number
computes it before repeats are removed and moves a few bytes per line instead of
the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_KEY = ("path", "loaded_at", "line_offset")
LOG_LINE_KEY = ("path", "line_offset")
#: Bytes of a file whose lines stay in one task.
PIECE_BYTES = 1 << 20


def latest_versions(uploads: DataFrame) -> DataFrame:
    """One row per path with the time of its latest upload."""
    return uploads.groupBy("path").agg(F.max("loaded_at").alias("latest_loaded_at"))


def current_rows(uploads: DataFrame, measured: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Rows of each path's latest upload, an exactly repeated row once.

    ``uploads`` needs ``path``, ``loaded_at`` and ``line_offset``; other columns must be functions of
    those three (copies are exact), so a plain ``distinct`` removes repeats.

    Rows of replaced uploads go first, by a join to the table of latest versions, which has one row per
    path. Adaptive execution measures that table at run time and broadcasts it when it is small; no text
    moves then. Otherwise it sort-merges on ``(path, loaded_at)``. Only current rows reach ``measured``,
    which may replace the text by numbers before the shuffle that removes repeats. That shuffle is by
    pieces of files: a hot path spreads over tasks, and jobs that count words per file find most of a file's
    lines together, which keeps their counts small. Adaptive execution may split a hot path in the join as well.
    """
    latest = latest_versions(uploads).withColumnRenamed("path", "latest_path")
    current = uploads.join(latest, F.expr("path = latest_path and loaded_at = latest_loaded_at"))
    rows = measured(current.select(*uploads.columns))
    pieces = rows.withColumn("piece", F.expr(f"line_offset div {PIECE_BYTES}"))
    return pieces.repartition("path", "piece").distinct().drop("piece")


def current_lines(uploads: DataFrame) -> DataFrame:
    """The current ``(path, line_offset, line)`` rows of an upload table."""
    return current_rows(uploads.select(*VERSION_KEY, "line")).select("path", "line_offset", "line")


def distinct_log_lines(log: DataFrame) -> DataFrame:
    """One row per ``(path, line_offset)`` of a log table.

    Redelivered rows are exact copies, so ``distinct`` over the selected
    columns keeps one of each. Callers select the key and the values they
    need first, so the shuffle carries only those.
    """
    return log.distinct()
