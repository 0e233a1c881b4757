"""Log-level, address and e-mail domain counts over log and text lines.

Inputs are lines DataFrames with a ``line`` column plus whatever grouping
columns an operator names (``service``, ``logged_at``, ...). Callers reduce
redelivered log rows first (``distinct_log_lines``); the operators here only
derive and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.patterns import dotted_quads, email_domains, log_level
from wordloom.plans.expand import top_k_per_group

ERROR_LEVELS = ("ERROR", "FATAL")


def _n():
    return F.count(F.lit(1)).alias("n")


def leveled(lines: DataFrame, *keep: str) -> DataFrame:
    """``(keep..., level)`` for lines that carry a log level; others dropped."""
    return lines.select(*keep, log_level("line").alias("level")).where(F.col("level").isNotNull())


def log_level_count(lines: DataFrame) -> DataFrame:
    """Lines per log level: ``(level, n)``."""
    return leveled(lines).groupBy("level").agg(_n())


def log_level_count_per_service(lines: DataFrame) -> DataFrame:
    """Lines per service and log level: ``(service, level, n)``."""
    return leveled(lines, "service").groupBy("service", "level").agg(_n())


def error_share(leveled_rows: DataFrame) -> DataFrame:
    """Per service and event day of ``(service, logged_at, level)`` rows: leveled lines,
    ERROR and FATAL lines, and their share."""
    return (
        leveled_rows.where(F.col("logged_at").isNotNull())
        .groupBy("service", F.to_date("logged_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("leveled"),
            F.count(F.when(F.col("level").isin(*ERROR_LEVELS), 1)).alias("errors"),
        )
        .withColumn("share", (F.col("errors") / F.col("leveled")).cast("double"))
    )


def error_share_by_service_day(lines: DataFrame) -> DataFrame:
    """Share of ERROR and FATAL among leveled lines per service and event day."""
    return error_share(leveled(lines, "service", "logged_at"))


def ip_address_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every dotted quad in the lines: ``(ip, n)``."""
    return lines.select(F.explode(dotted_quads("line")).alias("ip")).groupBy("ip").agg(_n())


def daily_ips(lines: DataFrame) -> DataFrame:
    """``(day, ip)`` per dotted-quad match, for lines with an event time."""
    return lines.where(F.col("logged_at").isNotNull()).select(
        F.to_date("logged_at").alias("day"), F.explode(dotted_quads("line")).alias("ip")
    )


def top_ips(day_ip_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent addresses per day of ``(day, ip)`` rows, ties by ip."""
    counted = day_ip_rows.groupBy("day", "ip").agg(_n())
    return top_k_per_group(counted, ["day"], [F.desc("n"), F.asc("ip")], k).select(
        "day", "ip", "n", F.col("rank").cast("int")
    )


def distinct_ips_estimate(day_ip_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per day of ``(day, ip)`` rows."""
    return day_ip_rows.groupBy("day").agg(F.approx_count_distinct("ip", rsd).cast("double").alias("estimate"))


def top_client_ips_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent dotted quads per event day, ties by ip."""
    return top_ips(daily_ips(lines), k)


def approx_distinct_clients_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct dotted quads per event day."""
    return distinct_ips_estimate(daily_ips(lines), rsd)


def email_domain_count(lines: DataFrame) -> DataFrame:
    """Occurrences of loosely cleaned e-mail domains: ``(domain, n)``."""
    return lines.select(F.explode(email_domains("line")).alias("domain")).groupBy("domain").agg(_n())


def email_domain_count_per_service(lines: DataFrame) -> DataFrame:
    """Occurrences of e-mail domains per service: ``(service, domain, n)``."""
    return (
        lines.select("service", F.explode(email_domains("line")).alias("domain"))
        .groupBy("service", "domain")
        .agg(_n())
    )


def is_late(lateness_hours: float = 2.0):
    """True when ``logged_at`` is missing or more than the lateness before ``received_at``."""
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_hours * 3600.0).cast("decimal(18,6)"))
    return F.col("logged_at").isNull() | ((F.col("received_at") - F.col("logged_at")) > limit)


def log_arrival_audit(log: DataFrame, lateness_hours: float = 2.0) -> DataFrame:
    """Per arrival day: all rows, redelivered copies and late first arrivals.

    Copies of a ``(path, line_offset)`` are exact (same arrival time), so all
    copies fall on one day: the first arrival and its repeats are counted
    there. A line is late when its event time is missing or more than
    ``lateness_hours`` before its arrival.
    """
    late = is_late(lateness_hours)
    per_line = log.groupBy("path", "line_offset").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
        F.max(late.cast("int")).alias("late"),
    )
    return per_line.groupBy(F.to_date("received_at").alias("day")).agg(
        F.sum("copies").cast("long").alias("rows"),
        F.sum(F.col("copies") - 1).cast("long").alias("redelivered"),
        F.sum("late").cast("long").alias("late"),
    )
