"""Results and the corpus itself as text files, written to a fresh folder and read back."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.jobs import corpus, keyed, logs
from wordloom.session import fresh_folder
from wordloom.sinks.text import as_text, write_key_value_text, write_text_files
from wordloom.sources.text_files import read_lines_with_offset

Job = Callable[[SparkSession, str], DataFrame]

MERGED_JOBS: dict[str, Job] = {
    "max_temperature": keyed.max_temperature,
    "min_temperature": keyed.min_temperature,
    "max_salary": keyed.max_salary,
    "total_salary": keyed.total_salary,
    "log_level_count": logs.log_level_count,
    "ip_address_count": logs.ip_address_count,
    "email_domain_count": corpus.email_domain_count,
}


def export_word_count(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write ``word<TAB>n`` lines, sorted by word in byte order, as one file in ``output``."""
    write_key_value_text(corpus.word_count(spark, tables_dir), output, single_file=True)


def read_key_value_text(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``word<TAB>n`` lines back into ``(word, n)``."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(folder).select(parts[0].alias("word"), parts[1].cast("long").alias("n"))


def word_count_single_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the word count to a fresh folder and read the written file back."""
    out = fresh_folder(spark, "word_count_export")
    export_word_count(spark, tables_dir, out)
    return read_key_value_text(spark, out)


def write_merged(result: DataFrame, output: str) -> None:
    """Write ``key<TAB>value`` lines as one file in ``output``, in byte order of the keys as text."""
    write_key_value_text(result, output, order=[as_text(F.col(c)) for c in result.columns[:-1]], single_file=True)


def merged_result_export(spark: SparkSession, tables_dir: str, jobs: Mapping[str, Job] = MERGED_JOBS) -> DataFrame:
    """``(job, line_number, line)``: every job's result as one merged text file, read back line by line."""
    output = fresh_folder(spark, "merged_results")
    files = []
    for name, job in jobs.items():
        write_merged(job(spark, tables_dir), f"{output}/{name}")
        files.append(read_lines_with_offset(spark, f"{output}/{name}").select(F.lit(name).alias("job"), "line_offset", "line"))
    in_order = Window.partitionBy("job").orderBy("line_offset")
    number = F.row_number().over(in_order).cast("long").alias("line_number")
    return reduce(DataFrame.union, files).select("job", number, "line")


def corpus_text_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus written as one text file per path, and ``(path, line_offset, line)`` read back."""
    output = fresh_folder(spark, "corpus_text")
    write_text_files(corpus.lines(spark, tables_dir), output)
    return read_text_files(spark, output)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a folder that ``write_text_files`` wrote, each under the path that its file stands for."""
    named = F.regexp_extract("path", r"/=([^/]*)\.txt$", 1)
    path = F.url_decode(F.replace(named, F.lit("+"), F.lit("%2B"))).alias("path")
    return read_lines_with_offset(spark, folder, recursive=True, keep_mark=True).select(path, "line_offset", "line")
