"""Keyed numeric records parsed from ``key,value`` CSV lines, and their aggregates.

Parsing follows the classic line format: trailing commas are dropped, the
rest is split at every comma with no quoting, and only lines with exactly two
fields are kept. Both fields are stripped of U+0000-U+0020; the key is kept
as is (case, quotes, byte-order mark), and the value must be an optional sign
and ASCII digits that fit in 64 bits. Rejected lines are reported with a
reason instead of failing the job.

Aggregates group by the key with partial aggregation on every task, so a key
holding most rows sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import jtrim

INTEGER = r"^[+-]?[0-9]+\z"

FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"


def _fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def with_parse(lines: DataFrame, line: str = "line", extra_fields: bool = False,
               on_error: str = "drop") -> DataFrame:
    """Add ``_key``, ``_value`` and ``_reason`` columns parsed from ``line``.

    ``_reason`` is NULL for a valid line, else ``field_count`` or ``bad_value``.
    With ``extra_fields`` a line of two or more fields is kept and its first
    two are used. With ``on_error="fail"`` a two-field line whose value is not
    a 64-bit integer fails the job instead of being set aside.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    fields = _fields(F.col(line))
    two = (F.size(fields) >= 2) if extra_fields else (F.size(fields) == 2)
    raw_value = jtrim(F.get(fields, 1))
    value = F.when(raw_value.rlike(INTEGER), raw_value.try_cast("long"))
    if on_error == "fail":
        value = F.when(two, F.coalesce(value, F.raise_error(F.concat(F.lit("not an integer: "), F.col(line)))))
    reason = F.when(~two, F.lit(FIELD_COUNT)).when(value.isNull(), F.lit(BAD_VALUE))
    return lines.select(
        "*",
        F.when(two, jtrim(F.get(fields, 0))).alias("_key"),
        F.when(two, value).alias("_value"),
        reason.alias("_reason"),
    )


def parse_key_value(lines: DataFrame, key: str = "key", value: str = "value",
                    keep: Iterable[str] = (), extra_fields: bool = False, on_error: str = "drop") -> DataFrame:
    """Valid lines as typed ``(keep..., key, value)`` rows; others are left out."""
    parsed = with_parse(lines, extra_fields=extra_fields, on_error=on_error)
    return parsed.where(F.col("_reason").isNull()).select(
        *keep, F.col("_key").alias(key), F.col("_value").alias(value)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines left out by :func:`parse_key_value`: ``(path, line_offset, line, reason)``."""
    parsed = with_parse(lines)
    return parsed.where(F.col("_reason").isNotNull()).select(
        "path", "line_offset", "line", F.col("_reason").alias("reason")
    )


def left_out_by_file(parsed: DataFrame) -> DataFrame:
    """Lines per path of :func:`with_parse` rows: all, used, and left out for each reason."""
    reason = F.col("_reason")
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("used"),
        F.count_if(reason == FIELD_COUNT).alias(FIELD_COUNT),
        F.count_if(reason == BAD_VALUE).alias(BAD_VALUE),
    )


AGGREGATES = ("total", "n", "maximum", "minimum", "average")


def aggregate_column(name: str, value: Column) -> Column:
    if name == "total":
        # Added up in decimal, so only a total that does not fit fails, not a sum on the way to it.
        return F.sum(value.cast("decimal(28,0)")).cast("long").alias("total")
    if name == "n":
        return F.count(value).alias("n")
    if name == "maximum":
        return F.max(value).alias("maximum")
    if name == "minimum":
        return F.min(value).alias("minimum")
    if name == "average":
        # The sum is exact in decimal before the one division to double.
        return (F.sum(value.cast("decimal(38,0)")).cast("double") / F.count(value)).alias("average")
    raise ValueError(f"unknown aggregate {name!r}; choose from {AGGREGATES}")


def aggregate_by_key(records: DataFrame, aggs: Iterable[str] = AGGREGATES, key: str = "key",
                     value: str = "value", key_name: str | None = None) -> DataFrame:
    """Sum, count, maximum, minimum and/or mean of ``value`` per ``key``."""
    return records.groupBy(F.col(key).alias(key_name or key)).agg(*[aggregate_column(a, F.col(value)) for a in aggs])


def approx_quantiles_by_key(records: DataFrame, key: str = "key", value: str = "value",
                            key_name: str | None = None, k: int = 1000) -> DataFrame:
    """Count and approximate 10th, 50th and 90th percentiles per key.

    Each percentile is one of the key's values, kept as a whole number; with ``k`` of 1000 its rank is
    within 0.4% of the exact one for all but about one in a hundred. The sketches merge across tasks.
    """
    name = key_name or key
    sketches = records.groupBy(F.col(key).alias(name)).agg(
        F.count(F.col(value)).alias("n"), F.kll_sketch_agg_bigint(F.col(value), k).alias("sketch")
    )
    at = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return sketches.select(name, "n", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(r)).alias(c) for c, r in at.items()])


def yearly_trend(readings: DataFrame) -> DataFrame:
    """``(path, readings, first_year, last_year, trend)`` of ``(path, year, temperature)`` rows.

    ``trend`` is the change in ten years: the median slope over all pairs of a path's years, each with its
    median temperature, so single wrong readings hardly matter (the Theil-Sen estimate). It is null with a
    single year. Years that are not four ASCII digits are left out. A path has at most 10,000 years, however
    many readings, so their slopes fit one row.
    """
    value = F.median(F.col("temperature").cast("double"))
    dated = readings.where(F.col("year").rlike(r"^[0-9]{4}\z")).withColumn("year", F.col("year").cast("int"))
    yearly = dated.groupBy("path", "year").agg(value.alias("value"), F.count(F.lit(1)).alias("n"))
    stations = yearly.groupBy("path").agg(
        F.sum("n").alias("readings"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sort_array(F.collect_list(F.struct("year", "value"))).alias("years"),
    )
    slopes = F.expr(
        "array_sort(flatten(transform(years, (a, i) -> transform(slice(years, i + 2, size(years)), b -> (b.value - a.value) / (b.year - a.year)))))"
    )
    middle = F.expr("(get(slopes, (size(slopes) - 1) div 2) + get(slopes, size(slopes) div 2)) / 2")
    return stations.withColumn("slopes", slopes).select("path", "readings", "first_year", "last_year", (10 * middle).alias("trend"))
