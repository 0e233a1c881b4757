"""Requests, traffic and visits from raw web access log lines.

Inputs hold one row per delivered line (``distinct_log_lines``).
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.patterns import DOTTED_QUAD
from wordloom.functions.text import WHITESPACE_CLASS

_TEXT = WHITESPACE_CLASS.replace("[", "[^")

# client, method, target and perhaps status and bytes, up to the end of the line.
REQUEST = (
    rf"(?s)^{WHITESPACE_CLASS}*({_TEXT}(?:.*{_TEXT})?){WHITESPACE_CLASS}+([a-zA-Z]+){WHITESPACE_CLASS}+(/{_TEXT}*)"
    rf"(?:{WHITESPACE_CLASS}+([0-9]{{3}}){WHITESPACE_CLASS}+([0-9]+))?{WHITESPACE_CLASS}*\z"
)


def with_request(lines: DataFrame) -> DataFrame:
    """Add ``client, method, target, status, bytes`` parsed from ``line``; all are null if it is no request.

    A request ends in a method of ASCII letters and a target that starts with ``/``, or in these and a
    three-digit status and a size within 64 bits. Everything before is the client.
    """
    client, method, target, status, size = (F.regexp_extract("line", REQUEST, i) for i in range(1, 6))
    valid = (client != "") & ((size == "") | size.try_cast("long").isNotNull())
    return lines.select(
        "*",
        F.when(valid, client).alias("client"),
        F.when(valid, method).alias("method"),
        F.when(valid, target).alias("target"),
        F.when(valid, status.try_cast("int")).alias("status"),
        F.when(valid, size.try_cast("long")).alias("bytes"),
    )


def traffic_by_day(requests: DataFrame) -> DataFrame:
    """Requests, failures, bytes and rejected lines per day and server of parsed lines.

    A null day or server is a group of its own.
    """
    return requests.groupBy(F.to_date("logged_at").alias("day"), "server").agg(
        F.count("client").alias("requests"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.coalesce(F.sum(F.col("bytes").cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("bytes"),
        F.count_if(F.col("client").isNull()).alias("rejected"),
    )


def first_address(line: str = "line"):
    """The first dotted quad of a line, or the empty string."""
    return F.regexp_extract(line, DOTTED_QUAD, 0)


def sessions(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Visits of ``(ip, logged_at)`` rows: ``(ip, session_start, session_end, requests)``.

    A request more than ``pause_minutes`` after the one before starts a new visit. Requests of one
    address within one time slot of that length always belong together, so they are counted first; only
    slots are put in order, and an address with very many requests has no more of them than others.
    """
    slots = requests.groupBy("ip", F.window("logged_at", f"{pause_minutes} minutes").alias("slot")).agg(
        F.min("logged_at").alias("first"), F.max("logged_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("ip").orderBy("first")
    pause = F.col("first") - F.lag("last").over(in_order)
    begins = F.when(pause <= F.make_dt_interval(mins=F.lit(pause_minutes)), 0).otherwise(1)
    numbered = slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy("ip", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("requests")
    ).drop("session")


def page(target: str = "target"):
    """The page of a request's target: path parts with a digit, such as ids, become ``*``."""
    return F.regexp_replace(target, r"(?<![^/])[^/0-9]*+[0-9][^/]*+", "*")


def pages_by_visit(requests: DataFrame) -> DataFrame:
    """``(pages)`` for each address and day of ``(ip, logged_at, page)`` rows: the different pages requested."""
    seen = requests.select("ip", F.to_date("logged_at").alias("day"), "page").distinct()
    return seen.groupBy("ip", "day").agg(F.collect_set("page").alias("pages")).select("pages")


def frequent_page_sets(visits: DataFrame, one_in: int = 1000) -> DataFrame:
    """``(pages, visits)``: sets of two or more pages that at least one in ``one_in`` of the written visits
    contain, in byte order and joined by spaces.

    FP-growth sends each page's part of every visit to one of many tasks, which grow a prefix tree of it, so
    no candidate set is counted that no visit holds.
    """
    least = visits.count() / one_in
    # A little less than the share, as its product with the number of visits may be rounded up.
    sets = FPGrowth(itemsCol="pages", minSupport=min(1.0, 0.999 / one_in)).fit(visits).freqItemsets
    frequent = sets.where((F.size("items") > 1) & (F.col("freq") >= least))
    return frequent.select(F.array_join(F.array_sort("items"), " ").alias("pages"), F.col("freq").alias("visits"))
