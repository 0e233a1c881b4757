"""Structured Streaming jobs over the line tables.

Every job reads a table as a file stream and counts each line once, however often and in whatever order
it is delivered. A micro-batch drops the lines whose keys earlier batches stored. Copies of a line share
their arrival time, so the keys are stored by day of arrival and a batch reads only the days it has rows
of. No watermark is involved: a line is never dropped for its time stamp, and no state grows in memory.

Each batch writes its keys, its counts and its late lines under its own id and replaces them if it runs
again. A job's state folder holds its checkpoint and these tables; running it again with the same folder
resumes where it stopped and reads only new files.

``available_now=True`` processes everything that is present and stops, which is how a scheduled job runs;
``False`` keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.patterns import dotted_quads, log_level
from wordloom.functions.text import ascii_words
from wordloom.sources.tables import ACCESS_LOG_SCHEMA, APP_LOG_SCHEMA, UPLOAD_SCHEMA
from wordloom.streaming.changelog import CountLog, read_batch, read_batches, read_written, write_batch

DEFAULT_LATENESS = "2 hours"
#: Files in one micro-batch, so that a first run over a large table is cut into batches that fit.
FILES_PER_BATCH = 1000

KEY_SCHEMA = "path string, line_offset long, arrived timestamp_ntz, day date, batch_id long"
ARRIVAL_SCHEMA = "arrived timestamp_ntz"
LEVEL_COUNT_SCHEMA = "level string, n bigint"
WORD_COUNT_SCHEMA = "word string, n bigint"
HOURLY_LEVEL_SCHEMA = "window_start timestamp_ntz, level string, n bigint"
HOURLY_IP_SCHEMA = "window_start timestamp_ntz, ip string, n bigint"


def read_stream(spark: SparkSession, location: str, schema: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a Parquet table; ``location`` may be a folder or a glob."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(location)


def is_late(lateness: str) -> Column:
    """True when the event time is missing or more than ``lateness`` before arrival."""
    return F.col("logged_at").isNull() | (F.col("received_at") - F.col("logged_at") > F.expr(f"INTERVAL {lateness}"))


def hour_of(column: str) -> Column:
    """The start of the wall-clock hour, in any session time zone."""
    return F.expr(f"{column} - make_dt_interval(0, 0, minute({column}), extract(SECOND FROM {column}))")


def new_lines(batch: DataFrame, batch_id: int, arrival: str, state_dir: str) -> DataFrame:
    """The lines of a micro-batch that no earlier batch had, each once; their keys are stored.

    Keys lie in a folder for each day, so only the folders of the batch's own days are ever listed.
    """
    keys_at = f"{state_dir}/keys"
    days = [str(row.day) for row in batch.select(F.to_date(arrival).alias("day")).distinct().collect()]  # a value per day
    seen = read_written(batch.sparkSession, f"{keys_at}/day={{{','.join(days)}}}", KEY_SCHEMA, basePath=keys_at)
    known = seen.where(F.col("batch_id") < batch_id).select("path", "line_offset", F.col("arrived").alias(arrival))
    keyed = batch.dropDuplicates(["path", "line_offset", arrival])
    fresh = keyed.join(known, ["path", "line_offset", arrival], "left_anti").persist()
    keys = fresh.select("path", "line_offset", F.col(arrival).alias("arrived"), F.to_date(arrival).alias("day"), F.lit(batch_id).alias("batch_id"))
    # Only the folders of this batch are replaced if it runs again.
    keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(keys_at)
    return fresh


def run_stream(stream: DataFrame, arrival: str, state_dir: str, available_now: bool,
               handle: Callable[[DataFrame, int], None]) -> None:
    """Call ``handle`` with the new lines of each micro-batch and the batch's id."""
    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, arrival, state_dir)
        handle(fresh, batch_id)
        fresh.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.trigger(processingTime="1 minute").start()


def log_level_count_stream(spark: SparkSession, source: str, state_dir: str, available_now: bool = True,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the per-level count stream and return the current counts ``(level, n)``."""
    log = CountLog(f"{state_dir}/counts", ["level"], LEVEL_COUNT_SCHEMA)

    def count(lines: DataFrame, batch_id: int) -> None:
        levels = lines.select(log_level("line").alias("level")).where("level is not null")
        log.add(levels.groupBy("level").agg(F.count("*").alias("n")), batch_id)

    run_stream(read_stream(spark, source, APP_LOG_SCHEMA, files_per_batch), "received_at", state_dir, available_now, count)
    return log.current(spark)


def word_count_stream(spark: SparkSession, source: str, state_dir: str, available_now: bool = True,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the word-count stream over all file versions and return ``(word, n)``."""
    log = CountLog(f"{state_dir}/counts", ["word"], WORD_COUNT_SCHEMA)

    def count(lines: DataFrame, batch_id: int) -> None:
        words = lines.select(F.explode(ascii_words("line")).alias("word"))
        log.add(words.groupBy("word").agg(F.count("*").alias("n")), batch_id)

    run_stream(read_stream(spark, source, UPLOAD_SCHEMA, files_per_batch), "loaded_at", state_dir, available_now, count)
    return log.current(spark)


def arrived_upto(spark: SparkSession, state_dir: str, batch_id: int) -> datetime | None:
    """The latest arrival that was read up to a micro-batch."""
    return read_batch(spark, f"{state_dir}/arrivals", batch_id, ARRIVAL_SCHEMA).agg(F.max("arrived")).first()[0]


def latest_arrival(lines: DataFrame, before: datetime | None) -> datetime | None:
    """The latest arrival once ``lines`` are read as well."""
    return max(filter(None, (before, lines.agg(F.max("received_at")).first()[0])), default=None)


def store_arrival(spark: SparkSession, state_dir: str, batch_id: int, upto: datetime | None) -> None:
    write_batch(spark.createDataFrame([(upto,)], ARRIVAL_SCHEMA), f"{state_dir}/arrivals", batch_id)


def settled(upto: datetime | None, lateness: str) -> Column:
    """No on-time line from before this event time is still to come, once lines that arrived at ``upto`` have
    been read; null if none have."""
    return F.lit(upto and str(upto)).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}")


def _hourly(stream: DataFrame, state_dir: str, log: CountLog, values: Column, lateness: str, available_now: bool) -> None:
    """Count the values of on-time lines per hour of event time.

    Late lines go to ``<state>/late``, and the counts of each hour to ``<state>/closed`` once it is over.
    """
    value = log.keys[1]

    def count(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        late = is_late(lateness)
        found = lines.where(~late).select(hour_of("logged_at").alias("window_start"), F.explode(values).alias(value))
        log.add(found.groupBy("window_start", value).agg(F.count("*").alias("n")), batch_id)
        write_batch(lines.where(late), f"{state_dir}/late", batch_id)
        before = arrived_upto(spark, state_dir, batch_id - 1)
        upto = latest_arrival(lines, before)
        was_over, is_over = (F.coalesce(F.col("window_start") < settled(at, lateness) - F.expr("INTERVAL 1 hour"), F.lit(False)) for at in (before, upto))
        closing = log.current(spark).where(is_over & ~was_over)
        added = read_batch(spark, log.path, batch_id, log.schema).where(was_over)  # from a file out of order
        write_batch(closing.unionByName(added), f"{state_dir}/closed", batch_id)
        store_arrival(spark, state_dir, batch_id, upto)

    run_stream(stream, "received_at", state_dir, available_now, count)


def log_level_count_hourly_stream(spark: SparkSession, source: str, state_dir: str, lateness: str = DEFAULT_LATENESS,
                                  available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly per-level counts of on-time log lines; late lines go to ``<state>/late/batches``.

    A line is late when its event time is missing or more than ``lateness`` before its arrival.
    """
    log = CountLog(f"{state_dir}/counts", ["window_start", "level"], HOURLY_LEVEL_SCHEMA)
    stream = read_stream(spark, source, APP_LOG_SCHEMA, files_per_batch)
    levels = F.array_compact(F.array(log_level("line")))
    _hourly(stream, state_dir, log, levels, lateness, available_now)
    return log.current(spark)


def ip_hits_per_hour_stream(spark: SparkSession, source: str, state_dir: str, lateness: str = DEFAULT_LATENESS,
                            available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly dotted-quad counts of on-time access lines; late lines go to ``<state>/late/batches``."""
    log = CountLog(f"{state_dir}/counts", ["window_start", "ip"], HOURLY_IP_SCHEMA)
    stream = read_stream(spark, source, ACCESS_LOG_SCHEMA, files_per_batch)
    _hourly(stream, state_dir, log, dotted_quads("line"), lateness, available_now)
    return log.current(spark)


def closed_hours(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """The counts that an hourly stream has given out as its hours ended.

    An on-time line arrives at most the allowed lateness after its hour's end, so an hour is given out, once,
    when lines that arrived later than that have been read. Only a file that comes out of order adds to it.
    """
    given = read_batches(spark, f"{state_dir}/closed", schema)
    return given.groupBy(*(c for c in given.columns if c not in ("n", "batch_id"))).agg(F.sum("n").alias("n"))
