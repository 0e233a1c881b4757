"""Batch jobs over the log stream tables ``app_log_lines`` and ``access_log_lines``.

A log line is named by ``(path, line_offset)`` and may be delivered more than
once. Each job derives the few values it needs from a line (level, address,
domain) before the dedupe, so the shuffle that drops redelivered copies
carries those values rather than the raw payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.patterns import dotted_quads, email_domains, log_level
from wordloom.operators import events, incidents, json_fields, logs, web
from wordloom.session import fresh_folder
from wordloom.sources.current import LOG_LINE_KEY, distinct_log_lines
from wordloom.sources.tables import ACCESS_LOG_LINES, APP_LOG_LINES, read_table

REQUEST_SCHEMA = "server string, logged_at timestamp_ntz, client string, status int, bytes bigint"


def app_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, APP_LOG_LINES)


def access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCESS_LOG_LINES)


def _leveled_lines(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    raw = app_log(spark, tables_dir)
    rows = raw.select(*LOG_LINE_KEY, *keep, log_level("line").alias("level")).where(F.col("level").isNotNull())
    return distinct_log_lines(rows)


def log_level_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application log lines per level, each delivered line once."""
    return _leveled_lines(spark, tables_dir).groupBy("level").agg(F.count(F.lit(1)).alias("n"))


def log_level_count_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application log lines per service and level."""
    return (
        _leveled_lines(spark, tables_dir, "service")
        .groupBy("service", "level")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def error_share_by_service_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ERROR and FATAL lines among leveled lines per service and event day."""
    return logs.error_share(_leveled_lines(spark, tables_dir, "service", "logged_at"))


def _distinct_with_quads(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    raw = access_log(spark, tables_dir)
    rows = raw.select(*LOG_LINE_KEY, *keep, dotted_quads("line").alias("ips")).where(F.size("ips") > 0)
    return distinct_log_lines(rows)


def ip_address_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every dotted quad in access log lines, each line once."""
    rows = _distinct_with_quads(spark, tables_dir)
    return rows.select(F.explode("ips").alias("ip")).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))


def _daily_quads(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _distinct_with_quads(spark, tables_dir, "logged_at").where(F.col("logged_at").isNotNull())
    return rows.select(F.to_date("logged_at").alias("day"), F.explode("ips").alias("ip"))


def top_client_ips_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent dotted quads per event day."""
    return logs.top_ips(_daily_quads(spark, tables_dir), k)


def approx_distinct_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct dotted quads per event day."""
    return logs.distinct_ips_estimate(_daily_quads(spark, tables_dir))


def email_domain_count_in_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail domains mentioned in application log lines, per service."""
    raw = app_log(spark, tables_dir)
    rows = raw.select(*LOG_LINE_KEY, "service", email_domains("line").alias("domains")).where(F.size("domains") > 0)
    return (
        distinct_log_lines(rows)
        .select("service", F.explode("domains").alias("domain"))
        .groupBy("service", "domain")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def log_arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, redelivered copies and late first arrivals."""
    raw = app_log(spark, tables_dir).select(*LOG_LINE_KEY, "logged_at", "received_at")
    return logs.log_arrival_audit(raw)


def error_pattern_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recurring ERROR and FATAL messages per service, without the ids they carry: lines, hosts, first and
    last time."""
    raw = app_log(spark, tables_dir).withColumn("level", log_level("line"))
    errors = raw.where(F.col("level").isin(*logs.ERROR_LEVELS)).select(
        *LOG_LINE_KEY, "service", "level", events.message_pattern("line").alias("pattern"), "host", "logged_at"
    )
    return events.error_digest(distinct_log_lines(errors))


def log_event_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole log events: each message with the stack trace that follows it."""
    raw = app_log(spark, tables_dir).select(*LOG_LINE_KEY, "line", "service", "logged_at")
    return events.assemble_events(distinct_log_lines(raw))


def web_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Visits per client address, which end after a pause of ``pause_minutes``."""
    raw = access_log(spark, tables_dir).select(*LOG_LINE_KEY, web.first_address().alias("ip"), "logged_at")
    return web.sessions(distinct_log_lines(raw.where("ip <> '' and logged_at is not null")), pause_minutes)


def write_requests(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write parsed access log lines to ``<output>/rejected=false`` and all others, with their ``line``, to
    ``<output>/rejected=true``."""
    raw = access_log(spark, tables_dir).select(*LOG_LINE_KEY, "server", "logged_at", "line")
    parsed = web.with_request(distinct_log_lines(raw)).withColumn("rejected", F.col("client").isNull())
    parsed.withColumn("line", F.when(F.col("rejected"), F.col("line"))).write.partitionBy("rejected").parquet(output)


def web_traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures, bytes and rejected lines per day and server, from a freshly parsed table."""
    output = fresh_folder(spark, "web_traffic")
    write_requests(spark, tables_dir, output)
    return web.traffic_by_day(spark.read.schema(REQUEST_SCHEMA).parquet(output))


def requests_before_errors(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """For each address that an ERROR or FATAL line names, the web requests it made in the ``hours`` before."""
    addresses = F.array_distinct(dotted_quads("line")).alias("ips")
    failed = app_log(spark, tables_dir).where(log_level("line").isin(*logs.ERROR_LEVELS) & F.col("logged_at").isNotNull())
    errors = distinct_log_lines(failed.select(*LOG_LINE_KEY, addresses, "service", "logged_at").where(F.size("ips") > 0))
    made = access_log(spark, tables_dir).where("logged_at is not null").select(*LOG_LINE_KEY, addresses, "logged_at")
    requests = distinct_log_lines(made.where(F.size("ips") > 0)).select(F.explode("ips").alias("ip"), "logged_at")
    return incidents.requests_before(errors.select(*LOG_LINE_KEY, F.explode("ips").alias("ip"), "service", "logged_at"), requests, hours)


def pages_visited_together(spark: SparkSession, tables_dir: str, one_in: int = 1000) -> DataFrame:
    """Sets of pages that one in ``one_in`` visitors of a day request, whatever ids the pages' paths carry."""
    raw = access_log(spark, tables_dir).where("logged_at is not null").select(*LOG_LINE_KEY, "logged_at", "line")
    requests = web.with_request(raw).where("client is not null").select(
        *LOG_LINE_KEY, web.first_address().alias("ip"), "logged_at", web.page().alias("page")
    )
    folder = fresh_folder(spark, "page_visits")
    web.pages_by_visit(requests.where("ip <> ''")).write.parquet(folder)
    return web.frequent_page_sets(spark.read.parquet(folder), one_in)


def write_json_lines(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the JSON lines of the application log to ``<output>/set_aside=false`` with their ``members``, and
    those that aren't valid to ``<output>/set_aside=true`` with their ``line``."""
    raw = app_log(spark, tables_dir).select(*LOG_LINE_KEY, "line").where(json_fields.starts_json())
    parsed = json_fields.with_members(distinct_log_lines(raw)).withColumn("set_aside", F.col("members").isNull())
    parsed.withColumn("line", F.when(F.col("set_aside"), F.col("line"))).write.partitionBy("set_aside").parquet(output)


def json_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of application log lines written as JSON, from freshly written tables of valid and other lines."""
    output = fresh_folder(spark, "json_lines")
    write_json_lines(spark, tables_dir, output)
    schema = (
        "path string, line_offset bigint, line string, set_aside boolean, "
        "members array<struct<field: string, kind: string, text: string, json: string>>"
    )
    valid = spark.read.schema(schema).parquet(output).where("not set_aside")
    return valid.select(*LOG_LINE_KEY, F.inline("members"))
