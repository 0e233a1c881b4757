"""Whole log events and recurring error messages from application log lines.

Inputs hold one row per delivered line (``distinct_log_lines``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.patterns import log_level
from wordloom.functions.text import WHITESPACE_CLASS, jtrim

_TEXT = WHITESPACE_CLASS.replace("[", "[^")

# A whole token with an ASCII digit, '@' or '='.
VARIABLE_TOKEN = rf"(?<!{_TEXT})[^ \t\n\x0B\f\r0-9@=]*+[0-9@=]{_TEXT}*+"

#: Lines of one file are put in order in pieces of about this many bytes.
PIECE_BYTES = 1 << 24


def message_pattern(line: Column | str) -> Column:
    """The message after the level of a log line, its tokens with a digit, ``@`` or ``=`` replaced by ``*``."""
    message = F.regexp_replace(jtrim(line), rf"^{_TEXT}+{WHITESPACE_CLASS}+", "")
    return F.regexp_replace(F.regexp_replace(message, VARIABLE_TOKEN, "*"), rf"{WHITESPACE_CLASS}+", " ")


def error_digest(errors: DataFrame) -> DataFrame:
    """Lines, hosts and first and last time of each pattern of ``(service, level, pattern, host, logged_at)``.

    Hosts are grouped first, so no task holds the set of them.
    """
    key = ["service", "level", "pattern"]
    per_host = errors.groupBy(*key, "host").agg(
        F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("first_seen"), F.max("logged_at").alias("last_seen")
    )
    return per_host.groupBy(*key).agg(
        F.sum("n").alias("n"),
        F.count("host").alias("hosts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def assemble_events(lines: DataFrame) -> DataFrame:
    """One row per event: its first line and the continuations directly after it, joined by line feeds.

    A continuation has no level and starts with a tab or ``Caused by:``; the first line of a file always
    starts an event. Lines are put in order within pieces of a file, and each piece gets the start of the
    event that runs into it, so a very long file is spread over many tasks.
    """
    level = log_level("line")
    follows = level.isNull() & (F.col("line").startswith("\t") | F.col("line").startswith("Caused by:"))
    rows = lines.select(
        "path", "line_offset", "line", "service", "logged_at", level.alias("level"),
        F.when(~follows, F.col("line_offset")).alias("start"),
        F.floor(F.col("line_offset") / PIECE_BYTES).alias("piece"),
    )
    earlier = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("path", "piece").agg(F.max("start").alias("last"), F.min("line_offset").alias("first"))
    running = pieces.select(
        "path", "piece", F.coalesce(F.max("last").over(earlier), F.min("first").over(earlier), "first").alias("running")
    )
    so_far = Window.partitionBy("path", "piece").orderBy("line_offset")
    events = rows.withColumn("start", F.max("start").over(so_far)).join(running, ["path", "piece"])
    head = F.min(F.struct("line_offset", "service", "level", "logged_at"))
    texts = F.array_sort(F.collect_list(F.struct("line_offset", "line")))
    return (
        events.groupBy("path", F.coalesce("start", "running").alias("event"))
        .agg(head.alias("head"), F.count(F.lit(1)).alias("lines"), F.array_join(texts["line"], "\n").alias("text"))
        .select("path", "head.*", "lines", "text")
    )
