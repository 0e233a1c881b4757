"""Jobs over the keyed CSV upload tables ``reading_lines`` and ``salary_lines``.

``reading_lines`` holds ``year,temperature`` lines, one file per weather
station; ``salary_lines`` holds ``dept,salary`` lines from HR exports. Both
are reduced to their current lines, parsed, and aggregated per key. Lines
that fail parsing are left out of the aggregates and reported by the
validation jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import keyed
from wordloom.sources.current import VERSION_KEY, current_lines, current_rows
from wordloom.sources.tables import READING_LINES, SALARY_LINES, read_table


def current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_lines(read_table(spark, tables_dir, READING_LINES))


def current_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_lines(read_table(spark, tables_dir, SALARY_LINES))


def parse_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(path, line_offset, year, temperature)`` rows of valid current lines."""
    return keyed.parse_key_value(
        current_readings(spark, tables_dir), "year", "temperature", keep=("path", "line_offset")
    )


def parse_salary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(path, line_offset, dept, salary)`` rows of valid current lines."""
    return keyed.parse_key_value(current_salaries(spark, tables_dir), "dept", "salary", keep=("path", "line_offset"))


def reading_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current temperature lines left out by the parser, with the reason."""
    return keyed.rejected_lines(current_readings(spark, tables_dir))


def salary_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current salary lines left out by the parser, with the reason."""
    return keyed.rejected_lines(current_salaries(spark, tables_dir))


def write_parsed_and_rejected(spark: SparkSession, tables_dir: str, table: str, output: str) -> None:
    """Write the typed rows of a keyed table to ``<output>/parsed`` and its left-out lines, with the
    reason, to ``<output>/rejected``."""
    parse = parse_reading_lines if table == READING_LINES else parse_salary_lines
    parse(spark, tables_dir).write.mode("errorifexists").parquet(f"{output}/parsed")
    rejected = keyed.rejected_lines(current_lines(read_table(spark, tables_dir, table)))
    rejected.write.mode("errorifexists").parquet(f"{output}/rejected")


def rejected_count(spark: SparkSession, tables_dir: str, table: str) -> int:
    """Number of current lines of a keyed table that the parser leaves out."""
    return keyed.rejected_lines(current_lines(read_table(spark, tables_dir, table))).count()


def _temps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.parse_key_value(current_readings(spark, tables_dir), "year", "value")


def _salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.parse_key_value(current_salaries(spark, tables_dir), "dept", "value")


def max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature per year: ``(year, maximum)``."""
    return keyed.aggregate_by_key(_temps(spark, tables_dir), ["maximum"], key="year")


def min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest valid temperature per year: ``(year, minimum)``."""
    return keyed.aggregate_by_key(_temps(spark, tables_dir), ["minimum"], key="year")


def average_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the valid temperatures per year, unrounded: ``(year, average)``."""
    return keyed.aggregate_by_key(_temps(spark, tables_dir), ["average"], key="year")


def temperature_summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count, maximum, minimum and mean temperature per year in one pass."""
    return keyed.aggregate_by_key(_temps(spark, tables_dir), keyed.AGGREGATES, key="year")


def temperature_range_per_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest temperature and reading count per station file and year."""
    parsed = keyed.parse_key_value(current_readings(spark, tables_dir), "year", "value", keep=("path",))
    return parsed.groupBy("path", "year").agg(
        *[keyed.aggregate_column(a, parsed["value"]) for a in ("minimum", "maximum", "n")]
    )


def approx_temperature_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and approximate 10th, 50th and 90th percentile temperature per year."""
    return keyed.approx_quantiles_by_key(_temps(spark, tables_dir), key="year")


def average_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid salary per department, unrounded: ``(dept, average)``."""
    return keyed.aggregate_by_key(_salaries(spark, tables_dir), ["average"], key="dept")


def max_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid salary per department: ``(dept, maximum)``."""
    return keyed.aggregate_by_key(_salaries(spark, tables_dir), ["maximum"], key="dept")


def total_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum of valid salaries per department, negatives included: ``(dept, total)``."""
    return keyed.aggregate_by_key(_salaries(spark, tables_dir), ["total"], key="dept")


def salary_summary_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count, maximum, minimum and mean salary per department in one pass."""
    return keyed.aggregate_by_key(_salaries(spark, tables_dir), keyed.AGGREGATES, key="dept")


def left_out_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each temperature and salary file that the keyed jobs use or leave out, by reason."""

    def reasons(rows: DataFrame) -> DataFrame:
        return keyed.with_parse(rows).select(*VERSION_KEY, "_reason")

    readings, salaries = (
        keyed.left_out_by_file(current_rows(read_table(spark, tables_dir, table).select(*VERSION_KEY, "line"), reasons))
        .select(F.lit(table).alias("source"), "*")
        for table in (READING_LINES, SALARY_LINES)
    )
    return readings.union(salaries)


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many degrees warmer or colder each weather station gets in ten years."""
    return keyed.yearly_trend(parse_reading_lines(spark, tables_dir))
