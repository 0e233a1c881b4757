"""Sorted, top-k and extreme-value results over words.

Global orders use Spark's range-partitioned sort; top-k uses
``TakeOrderedAndProject``, which keeps ``k`` rows per task. Extremes (longest
and shortest words) compare against a scalar subquery over the same
aggregated vocabulary, so the corpus is tokenized and shuffled once and no
value passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import ascii_words, sorted_letters
from wordloom.operators.frequency import lower_word_count, tokens, word_count, words
from wordloom.plans.expand import repeat_rows


def alphabetical_word_sort(lines: DataFrame) -> DataFrame:
    """Lowercased vocabulary with counts, in one global byte order of word."""
    return lower_word_count(lines).orderBy("word")


def top_frequent_words(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent lowercased words; ties by word; none if k <= 0."""
    k = max(int(k), 0)
    return lower_word_count(lines).orderBy(F.desc("n"), F.asc("word")).limit(k)


def most_frequent_word(lines: DataFrame) -> DataFrame:
    """The most frequent lowercased word; the first in byte order wins a tie."""
    return top_frequent_words(lines, 1)


def longest_words(lines: DataFrame) -> DataFrame:
    """All distinct Unicode tokens of the greatest code-point length, case kept."""
    vocab = tokens(lines).select("word").distinct()
    longest = vocab.agg(F.max(F.length("word"))).scalar()
    return vocab.where(F.length("word") == longest)


def shortest_words(lines: DataFrame) -> DataFrame:
    """Every occurrence of an ASCII word of the least length, case kept.

    The vocabulary is counted first; the shortest words are then expanded back
    into one row per occurrence in bounded chunks.
    """
    counted = word_count(lines)
    shortest = counted.agg(F.min(F.length("word"))).scalar()
    return repeat_rows(counted.where(F.length("word") == shortest), "n")


def anagram_groups(lines: DataFrame) -> DataFrame:
    """Each ASCII word occurrence with its sorted-letter signature.

    Ordered by signature, then word. Occurrences are aggregated to one row per
    distinct word, sorted, then expanded in bounded chunks, so a frequent word
    is neither shuffled once per occurrence nor sorted inside one task.
    """
    counted = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    signed = counted.select(sorted_letters(F.lower("word")).alias("signature"), "word", "n")
    return repeat_rows(signed, "n", order_cols=["signature", "word"])


def anagram_sets(lines: DataFrame) -> DataFrame:
    """Signatures shared by at least two distinct lowercased words.

    ``(signature, words, n)``: the distinct words sorted ascending and their
    total occurrences. Only distinct words are grouped, so a group holds at
    most the distinct arrangements of its letters.
    """
    vocab = lower_word_count(lines).select(sorted_letters("word").alias("signature"), "word", "n")
    return (
        vocab.groupBy("signature")
        .agg(F.sort_array(F.collect_list("word")).alias("words"), F.sum("n").cast("long").alias("n"))
        .where(F.size("words") >= 2)
    )


def approx_top_words(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter lowercased words: every word with count >= phi * total.

    Counts come from the partially aggregated vocabulary, so the estimate is
    the exact count and the threshold test is exact as well.
    """
    counted = lower_word_count(lines)
    total = counted.agg(F.sum("n")).scalar()
    return counted.where(F.col("n") >= F.lit(phi) * total).select(
        "word", F.col("n").cast("double").alias("estimate")
    )


def approx_distinct_word_count(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct lowercased words: ``(estimate)``."""
    w = lines.select(F.explode(ascii_words("line")).alias("w"))
    return w.agg(F.approx_count_distinct(F.lower("w"), rsd).cast("double").alias("estimate"))
