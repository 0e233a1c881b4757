"""Frequency counts over the tokens of lines.

Every operator takes a DataFrame with a string column ``line`` (and ``path``
where it groups by file) and returns a small typed result. The plans are
``Generate -> partial HashAggregate -> Exchange -> final HashAggregate``: each
task pre-counts its own tokens, so a word that holds a third of all
occurrences still sends one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    STOP_WORDS,
    VOWELS,
    ascii_words,
    base_name,
    letters,
    unicode_tokens,
)


def _n() -> Column:
    return F.count(F.lit(1)).alias("n")


def words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per ASCII word occurrence, case kept, with the ``keep`` columns."""
    return lines.select(*keep, F.explode(ascii_words("line")).alias("word"))


def lower_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per ASCII word occurrence, lowercased after tokenizing."""
    return lines.select(*keep, F.explode(ascii_words("line")).alias("w")).select(*keep, F.lower("w").alias("word"))


def tokens(lines: DataFrame) -> DataFrame:
    """One row per run of Unicode letters and decimal digits."""
    return lines.select(F.explode(unicode_tokens("line")).alias("word"))


def count_tokens_by(lines: DataFrame, predicate: Callable[[Column], Column] | None = None,
                    key: Callable[[Column], Column] | None = None) -> DataFrame:
    """Count ASCII words under a caller's predicate and grouping expression.

    ``predicate`` and ``key`` map the ``word`` column to a boolean and to a
    grouping value; without a key the word itself is the key. This is the
    template for new counting jobs: ``count_tokens_by(lines, lambda w:
    w.endswith("ing"), lambda w: F.length(w))`` counts -ing words by length.
    """
    w = words(lines)
    if predicate is not None:
        w = w.where(predicate(F.col("word")))
    k = key(F.col("word")) if key is not None else F.col("word")
    return w.groupBy(k.alias("key")).agg(_n())


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each ASCII word, case kept: ``(word, n)``."""
    return words(lines).groupBy("word").agg(_n())


def lower_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each lowercased ASCII word: ``(word, n)``."""
    return lower_words(lines).groupBy("word").agg(_n())


def case_insensitive_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each lowercased Unicode letter-and-digit token."""
    return tokens(lines).groupBy(F.lower("word").alias("word")).agg(_n())


def word_length_count(lines: DataFrame) -> DataFrame:
    """Histogram of Unicode token lengths in code points: ``(word_length, n)``."""
    return tokens(lines).groupBy(F.length("word").cast("long").alias("word_length")).agg(_n())


def character_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each Unicode letter of the lowercased lines: ``(letter, n)``."""
    return lines.select(F.explode(letters("line")).alias("letter")).groupBy("letter").agg(_n())


def first_letter_count(lines: DataFrame) -> DataFrame:
    """ASCII words per lowercased first letter: ``(letter, n)``."""
    return lower_words(lines).groupBy(F.substring("word", 1, 1).alias("letter")).agg(_n())


def last_letter_count(lines: DataFrame) -> DataFrame:
    """ASCII words per lowercased last letter: ``(letter, n)``."""
    return lower_words(lines).groupBy(F.substring("word", -1, 1).alias("letter")).agg(_n())


def reverse_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each ASCII word spelled backwards, case kept."""
    return words(lines).groupBy(F.reverse("word").alias("word")).agg(_n())


def even_odd_word_lengths(lines: DataFrame) -> DataFrame:
    """ASCII words of even and of odd length; a kind with no word has no row."""
    kind = F.when(F.length("word") % 2 == 0, "even length words").otherwise("odd length words")
    return words(lines).groupBy(kind.alias("kind")).agg(_n())


# After every run of non-letters becomes one space, each word start that is
# followed by another word captures the pair, through a zero-width lookahead.
BIGRAM_AT_WORD_START = "(?<![a-z])(?=([a-z]+ [a-z]+))"


def bigram_count(lines: DataFrame) -> DataFrame:
    """Occurrences of adjacent lowercased word pairs of one line, joined by a space.

    Lowercasing happens after the non-letters are replaced, so it only ever sees
    ASCII letters and cannot create new word characters.
    """
    spaced = F.lower(F.regexp_replace("line", "[^a-zA-Z]+", " "))
    pairs = F.regexp_extract_all(spaced, F.lit(BIGRAM_AT_WORD_START), 1)
    return lines.select(F.explode(pairs).alias("bigram")).groupBy("bigram").agg(_n())


def word_collocations(bigrams: DataFrame, least: int = 5) -> DataFrame:
    """Word pairs of a written ``(bigram, n)`` table that occur at least ``least`` times, with their lift.

    ``lift`` compares a pair's count with what the counts of its first and second word suggest: above 1,
    the words stand together more often than by chance. Rarer pairs count in all totals.
    """
    words = F.split("bigram", " ")
    pairs = bigrams.select(words[0].alias("first_word"), words[1].alias("second_word"), "n")
    total = float(bigrams.agg(F.sum("n")).first()[0] or 0)
    left = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("left"))
    right = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("right"))
    frequent = pairs.where(F.col("n") >= least).join(left, "first_word").join(right, "second_word")
    lift = F.col("n") * F.lit(total) / (F.col("left") * F.col("right"))
    return frequent.select("first_word", "second_word", "n", lift.alias("lift"))


def palindromes(lines: DataFrame) -> DataFrame:
    """Words equal to their reverse ignoring case; groups keep the word's case."""
    w = words(lines)
    low = F.lower("word")
    return w.where(low == F.reverse(low)).groupBy("word").agg(_n())


def stop_word_filter(lines: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Occurrences of lowercased words outside the stop-word list."""
    return lower_words(lines).where(~F.col("word").isin(list(stop_words))).groupBy("word").agg(_n())


def repeated_words(lines: DataFrame) -> DataFrame:
    """Lowercased words counted at least twice over all lines (a HAVING filter)."""
    return lower_word_count(lines).where(F.col("n") > 1)


def words_ending_with_s(lines: DataFrame) -> DataFrame:
    """Occurrences of each lowercased word whose last letter is s."""
    return lower_words(lines).where(F.col("word").endswith("s")).groupBy("word").agg(_n())


def word_count_per_file(lines: DataFrame) -> DataFrame:
    """Occurrences of each lowercased word per file (base name of ``path``)."""
    return (
        lower_words(lines.withColumn("file", base_name("path")), "file")
        .groupBy("file", "word")
        .agg(_n())
    )


def vowel_kind(letter: Column) -> Column:
    return F.when(letter.isin(*VOWELS), "vowels").otherwise("consonants")
