"""Requests that came before an error, from addresses that the error names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def requests_before(errors: DataFrame, requests: DataFrame, hours: int = 24) -> DataFrame:
    """``errors`` with ``requests``, how many its address made in the ``hours`` before, and ``last_request``.

    Both inputs have ``ip`` and ``logged_at``; a request at either end of the time counts. Nothing is joined
    by time. Instead, every error asks for two totals of its address: requests up to the error, and those
    before the span begins. Requests and questions are put in order within each hour of an address, and a
    table with one row per address and hour adds what came before, so an address that sends a tenth of all
    requests is spread over its hours.
    """
    slot = F.date_trunc("hour", "at").alias("slot")
    asked = errors.select("ip", "logged_at").distinct()
    span = F.make_dt_interval(hours=F.lit(hours))
    # At the same time, the beginning of a span comes before requests, and its end after them.
    questions = asked.select("ip", F.explode(F.array(
        F.struct((F.col("logged_at") - span).alias("at"), F.lit(0).alias("place"), "logged_at"),
        F.struct(F.col("logged_at").alias("at"), F.lit(2).alias("place"), "logged_at"),
    )).alias("q")).select("ip", "q.*")
    made = requests.join(asked.select("ip").distinct(), "ip", "left_semi").select(
        "ip", F.col("logged_at").alias("at"), F.lit(1).alias("place"), F.lit(None).cast("timestamp_ntz").alias("logged_at")
    )

    is_request = F.col("place") == 1
    so_far = Window.partitionBy("ip", "slot").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, 0)
    in_hour = made.union(questions).select("*", slot).select(
        "ip", "slot", "place", "logged_at",
        F.count(F.when(is_request, 1)).over(so_far).alias("n"), F.max(F.when(is_request, F.col("at"))).over(so_far).alias("last"),
    ).where(~is_request)
    hourly = made.select("ip", slot, "at").groupBy("ip", "slot").agg(F.count("*").alias("n"), F.max("at").alias("last"))
    # One row per address and hour with a request or a question, each with the hours before it.
    earlier = Window.partitionBy("ip").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(None).cast("timestamp_ntz")
    hours_asked = questions.select("ip", slot).distinct().select("ip", "slot", F.lit(0).cast("long").alias("n"), none.alias("last"))
    before = hourly.union(hours_asked).groupBy("ip", "slot").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    before = before.select("ip", "slot", F.sum("n").over(earlier).alias("n_before"), F.max("last").over(earlier).alias("last_before"))

    total = F.col("n") + F.coalesce("n_before", F.lit(0))
    answers = in_hour.join(before, ["ip", "slot"]).groupBy("ip", "logged_at").agg(
        F.sum(F.when(F.col("place") == 2, total).otherwise(-total)).alias("requests"),
        F.max(F.when(F.col("place") == 2, F.coalesce("last", "last_before"))).alias("last"),
    )
    last = F.when(F.col("requests") > 0, F.col("last")).alias("last_request")
    return errors.join(answers, ["ip", "logged_at"]).select(*errors.columns, "requests", last)
