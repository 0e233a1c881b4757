"""Probable misspellings: rare words one edit away from a frequent one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.plans.expand import top_k_per_group

#: Runs of letters, marks, digits and apostrophes; only those that are ASCII letters throughout are whole words.
WORD_RUN = r"[\p{L}\p{M}\p{Nd}'’]+"


def whole_word_count(lines: DataFrame, least_letters: int = 4) -> DataFrame:
    """``(word, n)`` of lowercased ASCII words that no apostrophe, digit or other letter adjoins."""
    runs = lines.select(F.explode(F.regexp_extract_all("line", F.lit(WORD_RUN), 0)).alias("run"))
    words = runs.where(F.col("run").rlike(f"^[a-zA-Z]{{{least_letters},}}$"))
    return words.groupBy(F.lower("run").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def misspelled_words(words: DataFrame, times: int = 10) -> DataFrame:
    """``(word, n, correction, correction_n)`` for each of the written ``words (word, n)`` that is one edit
    away from a word at least ``times`` as frequent. The most frequent one is the correction.

    An edit adds, drops or replaces a letter or swaps two neighbours. Two such words are equal after dropping
    at most one letter from each, so they meet in a join on these shorter forms, of which a word has one more
    than letters. At most 26 words for each letter share a form, however many words there are.
    """
    forms = F.expr("array_distinct(transform(sequence(0, length(word)), i -> xxhash64(if(i = 0, word, concat(left(word, i - 1), substring(word, i + 1))))))")
    rare = words.select("word", "n", F.explode(forms).alias("form"))
    frequent = words.where(F.col("n") >= times).select("word", "n", F.explode(forms).alias("form"))
    frequent = frequent.select("form", F.col("word").alias("correction"), F.col("n").alias("correction_n"))
    pairs = rare.join(frequent, "form").where((F.col("correction_n") >= times * F.col("n")) & (F.col("word") != F.col("correction")))
    swapped = (
        "length(word) = length(correction) and exists(sequence(1, length(word) - 1), i -> "
        "concat(left(word, i - 1), substring(word, i + 1, 1), substring(word, i, 1), substring(word, i + 2)) = correction)"
    )
    near = pairs.drop("form").distinct().where(f"levenshtein(word, correction) = 1 or {swapped}")
    return top_k_per_group(near, ["word"], [F.desc("correction_n"), F.asc("correction")], 1).drop("rank")
