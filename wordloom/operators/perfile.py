"""Per-file statistics, an inverted index and tf-idf weights.

A file is either a full ``path`` or its base name (``file``), as each operator
states. All inputs are lines DataFrames with ``path`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import STOP_WORDS, as_decimal, base_name, digit_runs
from wordloom.operators.frequency import lower_words
from wordloom.operators.stats import measure
from wordloom.plans.expand import top_k_per_group
from wordloom.session import fresh_folder

FILE_STATISTICS_MEASURES = ("lines", "nonempty_lines", "words", "bytes", "numbers")


def file_statistics_from_measures(measured: DataFrame) -> DataFrame:
    """Sum per-line measures per path: ``(path, lines, nonempty_lines, words, bytes, numbers)``."""
    return measured.groupBy("path").agg(*[F.sum(m).cast("long").alias(m) for m in FILE_STATISTICS_MEASURES])


def file_statistics(lines: DataFrame) -> DataFrame:
    """Lines, non-empty lines, ASCII words, UTF-8 bytes and digit runs per path."""
    return file_statistics_from_measures(measure(lines, FILE_STATISTICS_MEASURES, keep=("path",)))


def total_words_per_file_from_measures(measured: DataFrame) -> DataFrame:
    return (
        measured.groupBy(base_name("path").alias("file"))
        .agg(F.sum("words").cast("long").alias("n"))
        .where(F.col("n") > 0)
    )


def total_words_per_file(lines: DataFrame) -> DataFrame:
    """ASCII words per file (base name); a file without words has no row."""
    return total_words_per_file_from_measures(measure(lines, ("words",), keep=("path",)))


def lines_per_file_from_measures(measured: DataFrame) -> DataFrame:
    return (
        measured.groupBy(base_name("path").alias("file"))
        .agg(F.sum("nonempty_lines").cast("long").alias("n"))
        .where(F.col("n") > 0)
    )


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Non-empty lines per file (base name); a line of spaces counts."""
    return lines_per_file_from_measures(measure(lines, ("nonempty_lines",), keep=("path",)))


def number_stats_per_file(lines: DataFrame) -> DataFrame:
    """Count, exact sum and maximum of digit runs per file (base name)."""
    runs = lines.select(base_name("path").alias("file"), F.explode(digit_runs("line")).alias("d"))
    value = as_decimal("d")
    return runs.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(value).cast("decimal(38,0)").alias("total"),
        F.max(value).cast("decimal(38,0)").alias("maximum"),
    )


def approx_distinct_words_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each file's lowercased vocabulary: ``(file, estimate)``."""
    w = lower_words(lines.withColumn("file", base_name("path")), "file")
    return w.groupBy("file").agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def top_words_per_file(lines: DataFrame, k: int = 5, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent non-stop lowercased words of each file (base name).

    Ranked by count descending, then word; ``rank`` counts from 1.
    """
    w = lower_words(lines.withColumn("file", base_name("path")), "file")
    counted = w.where(~F.col("word").isin(list(stop_words))).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counted, ["file"], [F.desc("n"), F.asc("word")], k).select(
        "file", "word", "n", F.col("rank").cast("int")
    )


def path_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each lowercased word per full path: ``(path, word, tf)``."""
    return lower_words(lines, "path").groupBy("path", "word").agg(F.count(F.lit(1)).alias("tf"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """For each lowercased word, the sorted distinct paths holding it.

    ``(word, files, n, paths)``. Postings are first reduced to one row per
    (word, path); only then are a word's paths gathered into its array.
    """
    postings = path_word_counts(lines)
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("tf").cast("long").alias("n"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )


def tf_idf_per_file(lines: DataFrame) -> DataFrame:
    """Term frequency, document frequency and tf-idf of each word per path.

    ``tf_idf = tf * ln(N / df)`` with N the number of paths holding a word.
    The postings (one row per path and word) feed three uses: the rows, the
    document frequency of each word and the document count. They are written
    once to a table below ``spark.checkpoint.dir`` and read back for all
    three, so the text is tokenized and shuffled once and the lineage is cut.
    The document frequencies (one row per word) are joined back to the
    postings; adaptive execution broadcasts them when small and otherwise
    splits the partitions of very common words.
    """
    spark = lines.sparkSession
    folder = fresh_folder(spark, "tf_idf_postings")
    path_word_counts(lines).write.parquet(folder)
    postings = spark.read.schema("path string, word string, tf bigint").parquet(folder)
    df_ = postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = postings.agg(F.count_distinct("path")).scalar()
    return postings.join(df_, "word").select(
        "path",
        "word",
        F.col("tf").cast("long").alias("tf"),
        F.col("df").cast("long").alias("df"),
        (F.col("tf") * F.ln(n_docs / F.col("df"))).cast("double").alias("tf_idf"),
    )


def inverted_index_postings(lines: DataFrame) -> DataFrame:
    """One posting per lowercased word and path that holds it: ``(word, path, n)``.

    Sorted by word, then path. Each row is bounded, however many files share a
    word, and the range sort on both columns spreads a common word over tasks.
    """
    postings = path_word_counts(lines)
    return postings.select("word", "path", F.col("tf").alias("n")).orderBy("word", "path")


def upload_profile(uploads: DataFrame) -> DataFrame:
    """Profile of each upload of an upload table, its repeated rows once.

    ``(load_id, path, loaded_at, lines, words, distinct_words)``: an upload is
    one version of one file, so this shows what every load brought, replaced
    versions included. Counts are per-line sums; the distinct words are
    counted from distinct (upload, word) pairs, which partial aggregation
    reduces in each task before the shuffle.
    """
    rows = uploads.select("load_id", "path", "loaded_at", "line_offset", "line").distinct()
    totals = rows.groupBy("load_id", "path", "loaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.regexp_count("line", F.lit("[a-zA-Z]+"))), F.lit(0)).cast("long").alias("words"),
    )
    vocab = (
        lower_words(rows, "load_id")
        .select("load_id", "word")
        .distinct()
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    return totals.join(vocab, "load_id", "left").select(
        "load_id", "path", "loaded_at", "lines", "words", F.coalesce("distinct_words", F.lit(0)).alias("distinct_words")
    )


def version_changes(rows: DataFrame) -> DataFrame:
    """Lines that each later upload of a path added or removed: ``(path, loaded_at, line, change)``.

    ``rows`` holds every upload's distinct ``(path, loaded_at, line_offset, line)`` rows. A line's count in
    an upload adds to that upload and is taken from the next one, so uploads need no join to each other.
    """
    counts = rows.groupBy("path", "loaded_at", "line").agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("path").orderBy("loaded_at")
    uploads = rows.select("path", "loaded_at").distinct().select(
        "path", "loaded_at", F.lead("loaded_at").over(in_order).alias("next"), (F.row_number().over(in_order) > 1).alias("later")
    )
    own = F.struct(F.when(F.col("later"), F.col("loaded_at")).alias("loaded_at"), F.col("n").alias("change"))
    following = F.struct(F.col("next").alias("loaded_at"), (-F.col("n")).alias("change"))
    changes = counts.join(uploads, ["path", "loaded_at"]).select("path", "line", F.inline(F.array(own, following)))
    return (
        changes.where("loaded_at is not null").groupBy("path", "loaded_at", "line").agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )
