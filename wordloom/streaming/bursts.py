"""Alerts for client addresses that send many requests in a short time, given out while requests come in.

An alert can change as long as an on-time request may still arrive from before it. It is therefore given out
once lines that arrived later than that have been read, and then stays. The state between micro-batches is the
number of requests per address and time since the last alerts that could change, so it doesn't grow with the
age of the stream.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.web import first_address
from wordloom.sources.tables import ACCESS_LOG_SCHEMA
from wordloom.streaming.changelog import read_batch, read_batches, write_batch
from wordloom.streaming.jobs import (
    ARRIVAL_SCHEMA,
    DEFAULT_LATENESS,
    FILES_PER_BATCH,
    arrived_upto,
    is_late,
    latest_arrival,
    read_stream,
    run_stream,
    settled,
    store_arrival,
)

ALERT_SCHEMA = "ip string, alerted_at timestamp_ntz, requests bigint"
OPEN_SCHEMA = "ip string, logged_at timestamp_ntz, n bigint, alerted boolean"


def request_burst_alerts(spark: SparkSession, source: str, state_dir: str, least: int = 5, minutes: int = 60,
                         lateness: str = DEFAULT_LATENESS, available_now: bool = True,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run the stream and return ``(ip, alerted_at, requests)``: times at which an address had sent at least
    ``least`` requests within ``minutes``, with no other alert for it within as long before.

    Alerts that no request can change any more are in ``<state>/alerts/batches``, late lines in
    ``<state>/late/batches``. The result also has the alerts that the requests read so far would give. Files
    must come in order of arrival: a request from before the alerts given out raises none itself.
    """

    def alert(lines: DataFrame, batch_id: int) -> None:
        late = is_late(lateness)
        write_batch(lines.where(late), f"{state_dir}/late", batch_id)
        before = arrived_upto(spark, state_dir, batch_id - 1)
        upto = latest_arrival(lines, before)
        made = lines.where(~late).select(first_address().alias("ip"), "logged_at", F.lit(1).alias("n"), F.lit(False).alias("alerted"))
        known = read_batch(spark, f"{state_dir}/open", batch_id - 1, OPEN_SCHEMA).unionByName(made.where("ip <> ''"))
        requests = known.groupBy("ip", "logged_at").agg(F.sum("n").alias("n"), F.bool_or("alerted").alias("alerted"))
        found = bursts(requests, settled(before, lateness), least, minutes).where(F.col("alerted_at") < settled(upto, lateness))
        write_batch(found, f"{state_dir}/alerts", batch_id)
        given = read_batch(spark, f"{state_dir}/alerts", batch_id, ALERT_SCHEMA).select("ip", F.col("alerted_at").alias("logged_at"), F.lit(True).alias("now"))
        still_open = requests.where(F.col("logged_at") > settled(upto, lateness) - F.make_dt_interval(mins=F.lit(minutes)))
        marked = still_open.join(given, ["ip", "logged_at"], "left").withColumn("alerted", F.col("alerted") | F.col("now").isNotNull())
        write_batch(marked.drop("now"), f"{state_dir}/open", batch_id)
        store_arrival(spark, state_dir, batch_id, upto)  # last, as it marks the batch as complete

    run_stream(read_stream(spark, source, ACCESS_LOG_SCHEMA, files_per_batch), "received_at", state_dir, available_now, alert)
    last = read_batches(spark, f"{state_dir}/arrivals", ARRIVAL_SCHEMA).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    given = read_batches(spark, f"{state_dir}/alerts", ALERT_SCHEMA).where(F.col("batch_id") <= last).drop("batch_id")
    still_open = read_batch(spark, f"{state_dir}/open", last, OPEN_SCHEMA)
    return given.unionByName(bursts(still_open, settled(arrived_upto(spark, state_dir, last), lateness), least, minutes))


def bursts(requests: DataFrame, since: Column, least: int, minutes: int) -> DataFrame:
    """New alerts from ``since`` on (null: from the start) for ``(ip, logged_at, n, alerted)``, one row per time.

    A request counts from its time until ``minutes`` later. In each slot of that length, those that stop
    counting are the ones of the slot before, so a running total within the slot gives every count, and a
    busy address is spread over its slots. Only times with enough requests are then gone through in order.
    """
    length = F.make_dt_interval(mins=F.lit(minutes))
    none = F.lit(0).cast("long")
    starts = requests.select("ip", F.col("logged_at").alias("at"), F.col("n").alias("started"), none.alias("stopped"), "alerted")
    stops = requests.select("ip", (F.col("logged_at") + length).alias("at"), none.alias("started"), F.col("n").alias("stopped"), F.lit(False).alias("alerted"))
    changes = starts.unionByName(stops).groupBy("ip", "at").agg(
        F.sum("started").alias("started"), F.sum("stopped").alias("stopped"), F.bool_or("alerted").alias("alerted")
    )
    slot = Window.partitionBy("ip", "slot")
    so_far = F.sum(F.col("started") - F.col("stopped")).over(slot.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    counted = changes.withColumn("slot", F.window("at", f"{minutes} minutes")["start"]).withColumn("requests", so_far + F.sum("stopped").over(slot))
    enough = (F.col("started") > 0) & (F.col("requests") >= least) & F.coalesce(F.col("at") >= since, F.lit(True))
    times = counted.where(enough | F.col("alerted")).select("ip", F.col("at").alias("alerted_at"), "requests", "alerted")
    in_order = times.repartition("ip").sortWithinPartitions("ip", "alerted_at")
    return in_order.mapInArrow(lambda batches: _spaced(batches, minutes * 60_000_000), ALERT_SCHEMA)


def _spaced(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Keep times at least ``length`` microseconds after the alert before, given out earlier or kept here."""
    address, last = None, 0
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        times = batch["alerted_at"].cast(pa.int64()).to_pylist()
        for i, (ip, at, alerted) in enumerate(zip(batch["ip"].to_pylist(), times, batch["alerted"].to_pylist())):
            if alerted or ip != address or at - last >= length:
                address, last, keep[i] = ip, at, not alerted
        yield batch.filter(pa.array(keep)).select(["ip", "alerted_at", "requests"])
