"""Global and per-line statistics built from per-line measures.

Each statistic is the sum (or maximum) of a few numbers computed per line:
words, letters, sentence pieces, digit runs. Computing these numbers with one
regular-expression scan per line avoids exploding the line into one row per
token, and lets a job compute them before any shuffle: the shuffle that picks
the current version of each line then moves a handful of longs per line
instead of the text.

A :class:`LineStatistic` names the measures it needs and how to finish them.
``stat.on(lines)`` runs it on a lines DataFrame; ``stat.finish(measured)``
runs it on rows that already hold the measures.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    ASCII_WORD,
    DIGIT_RUN,
    NOT_LETTER_OR_DIGIT,
    as_decimal,
    ascii_words,
    count_matches,
    digit_runs,
    sentence_pieces,
    worded_sentence_pieces,
)

CONSONANT = "[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z]"
VOWEL = "[aeiouAEIOU]"
WORD_START = "(?<![a-zA-Z])"
WORD_END = "(?![a-zA-Z])"

DECIMAL = "decimal(38,0)"


NOT_LETTER_RUN = r"\P{L}+"


def _kept_length(line: Column, drop_runs: str) -> Column:
    """Code points left after deleting the runs matching ``drop_runs``.

    Deleting the gaps between letters makes one regex match per gap instead of
    one per letter, which is the cheaper way to count the letters of a line.
    """
    return F.length(F.regexp_replace(line, drop_runs, "")).cast("long")


def _digit_total(line: Column) -> Column:
    zero = F.lit(0).cast(DECIMAL)
    return F.aggregate(digit_runs(line), zero, lambda acc, d: (acc + as_decimal(d)).cast(DECIMAL))


def _digit_max(line: Column) -> Column:
    return F.array_max(F.transform(digit_runs(line), as_decimal))


def _longest_word(line: Column) -> Column:
    return F.aggregate(
        ascii_words(line), F.lit(""), lambda acc, w: F.when(F.length(w) > F.length(acc), w).otherwise(acc)
    )


# Per-line measures, each a function of the line column.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "lines": lambda line: F.lit(1).cast("long"),
    "nonempty_lines": lambda line: (F.length(line) > 0).cast("long"),
    "bytes": lambda line: F.octet_length(line).cast("long"),
    "words": lambda line: count_matches(line, ASCII_WORD),
    "ascii_letters": lambda line: _kept_length(line, "[^a-zA-Z]+"),
    "sentences": sentence_pieces,
    "worded_sentences": worded_sentence_pieces,
    "non_alnum": lambda line: count_matches(line, NOT_LETTER_OR_DIGIT),
    "vowel_start_words": lambda line: count_matches(line, WORD_START + VOWEL),
    "capital_start_words": lambda line: count_matches(line, WORD_START + "[A-Z]"),
    "consonant_end_words": lambda line: count_matches(line, CONSONANT + WORD_END),
    "two_vowel_words": lambda line: count_matches(
        line, WORD_START + CONSONANT + "*" + VOWEL + CONSONANT + "*" + VOWEL + "[a-zA-Z]*"
    ),
    "vowel_letters": lambda line: (F.length(F.lower(line)) - F.length(F.translate(F.lower(line), "aeiou", ""))).cast(
        "long"
    ),
    "unicode_letters": lambda line: _kept_length(F.lower(line), NOT_LETTER_RUN),
    "numbers": lambda line: count_matches(line, DIGIT_RUN),
    "number_total": _digit_total,
    "number_max": _digit_max,
    "longest_word": _longest_word,
}


def measure(lines: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = (), line: str = "line") -> DataFrame:
    """Project ``lines`` to the ``keep`` columns plus the named per-line measures."""
    return lines.select(*keep, *[MEASURES[n](F.col(line)).alias(n) for n in names])


@dataclass(frozen=True)
class LineStatistic:
    measures: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]

    def on(self, lines: DataFrame) -> DataFrame:
        return self.finish(measure(lines, self.measures))


def _total(m: str) -> Column:
    return F.coalesce(F.sum(m), F.lit(0)).cast("long")


def _count_stat(m: str) -> LineStatistic:
    return LineStatistic((m,), lambda df: df.agg(_total(m).alias("n")))


LINE_COUNT = _count_stat("lines")
TOTAL_WORD_COUNT = _count_stat("words")
SENTENCE_COUNT = _count_stat("sentences")
SPACE_PUNCTUATION_COUNT = _count_stat("non_alnum")
WORDS_STARTING_WITH_VOWEL = _count_stat("vowel_start_words")
CAPITALIZED_WORD_COUNT = _count_stat("capital_start_words")
CONSONANT_ENDING_WORD_COUNT = _count_stat("consonant_end_words")
WORDS_WITH_TWO_VOWELS = _count_stat("two_vowel_words")

AVERAGE_WORD_LENGTH = LineStatistic(
    ("ascii_letters", "words"),
    lambda df: df.agg(F.try_divide(F.sum("ascii_letters"), F.sum("words")).cast("double").alias("average")),
)

AVERAGE_WORDS_PER_SENTENCE = LineStatistic(
    ("words", "worded_sentences"),
    lambda df: df.agg(F.try_divide(F.sum("words"), F.sum("worded_sentences")).cast("double").alias("average")),
)


def _vowel_consonant(df: DataFrame) -> DataFrame:
    totals = df.agg(_total("vowel_letters").alias("v"), _total("unicode_letters").alias("l"))
    kinds = F.array(
        F.struct(F.lit("vowels").alias("kind"), F.col("v").alias("n")),
        F.struct(F.lit("consonants").alias("kind"), (F.col("l") - F.col("v")).alias("n")),
    )
    return totals.select(F.inline(kinds)).where(F.col("n") > 0)


VOWEL_CONSONANT_COUNT = LineStatistic(("vowel_letters", "unicode_letters"), _vowel_consonant)

SUM_NUMBERS = LineStatistic(("number_total",), lambda df: df.agg(F.sum("number_total").cast(DECIMAL).alias("total")))

MAX_NUMBER = LineStatistic(("number_max",), lambda df: df.agg(F.max("number_max").cast(DECIMAL).alias("maximum")))

AVERAGE_NUMBER = LineStatistic(
    ("number_total", "numbers"),
    lambda df: df.agg(
        F.try_divide(F.sum("number_total").cast("double"), F.sum("numbers")).cast("double").alias("average")
    ),
)


def line_count(lines: DataFrame) -> DataFrame:
    """All lines, blank ones included: ``(n)``."""
    return LINE_COUNT.on(lines)


def total_word_count(lines: DataFrame) -> DataFrame:
    """All ASCII word occurrences: ``(n)``."""
    return TOTAL_WORD_COUNT.on(lines)


def sentence_count(lines: DataFrame) -> DataFrame:
    """Non-blank pieces between '.', '!', '?' and line ends: ``(n)``."""
    return SENTENCE_COUNT.on(lines)


def space_punctuation_count(lines: DataFrame) -> DataFrame:
    """Code points that are neither Unicode letters nor decimal digits: ``(n)``."""
    return SPACE_PUNCTUATION_COUNT.on(lines)


def words_starting_with_vowel(lines: DataFrame) -> DataFrame:
    """ASCII words whose first letter is a vowel in either case: ``(n)``."""
    return WORDS_STARTING_WITH_VOWEL.on(lines)


def capitalized_word_count(lines: DataFrame) -> DataFrame:
    """ASCII words whose first letter is A-Z: ``(n)``."""
    return CAPITALIZED_WORD_COUNT.on(lines)


def consonant_ending_word_count(lines: DataFrame) -> DataFrame:
    """ASCII words whose last letter is not a vowel: ``(n)``."""
    return CONSONANT_ENDING_WORD_COUNT.on(lines)


def words_with_two_vowels(lines: DataFrame) -> DataFrame:
    """ASCII words with at least two vowels, repeats included: ``(n)``."""
    return WORDS_WITH_TWO_VOWELS.on(lines)


def average_word_length(lines: DataFrame) -> DataFrame:
    """Mean length of ASCII word occurrences; NULL without words: ``(average)``."""
    return AVERAGE_WORD_LENGTH.on(lines)


def average_words_per_sentence(lines: DataFrame) -> DataFrame:
    """Mean words per sentence piece, over pieces with words: ``(average)``."""
    return AVERAGE_WORDS_PER_SENTENCE.on(lines)


def vowel_consonant_count(lines: DataFrame) -> DataFrame:
    """Letters in aeiou against all other letters of the lowercased lines."""
    return VOWEL_CONSONANT_COUNT.on(lines)


def sum_numbers(lines: DataFrame) -> DataFrame:
    """Exact sum of all digit runs as decimal(38,0); NULL without numbers."""
    return SUM_NUMBERS.on(lines)


def max_number(lines: DataFrame) -> DataFrame:
    """Largest digit run by value as decimal(38,0); NULL without numbers."""
    return MAX_NUMBER.on(lines)


def average_number(lines: DataFrame) -> DataFrame:
    """Mean value of all digit runs; NULL without numbers."""
    return AVERAGE_NUMBER.on(lines)


def distinct_word_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct lowercased ASCII words: ``(n)``."""
    w = lines.select(F.explode(ascii_words("line")).alias("w")).select(F.lower("w").alias("word"))
    return w.agg(F.count_distinct("word").cast("long").alias("n"))


# Per-line outputs, keyed by (path, line_offset).
def _per_line(m: str, out: str) -> LineStatistic:
    return LineStatistic((m,), lambda df: df.select("path", "line_offset", F.col(m).alias(out)))


WORDS_PER_LINE = _per_line("words", "n")
NUMBERS_PER_LINE = _per_line("numbers", "n")
LONGEST_WORD_PER_LINE = _per_line("longest_word", "word")


def _keyed_on(stat: LineStatistic, lines: DataFrame) -> DataFrame:
    return stat.finish(measure(lines, stat.measures, keep=("path", "line_offset")))


def words_per_line(lines: DataFrame) -> DataFrame:
    """ASCII words on each line, 0 if none: ``(path, line_offset, n)``."""
    return _keyed_on(WORDS_PER_LINE, lines)


def numbers_per_line(lines: DataFrame) -> DataFrame:
    """Digit runs on each line, 0 if none: ``(path, line_offset, n)``."""
    return _keyed_on(NUMBERS_PER_LINE, lines)


def longest_word_per_line(lines: DataFrame) -> DataFrame:
    """Longest ASCII word of each line, leftmost on a tie, '' if none."""
    return _keyed_on(LONGEST_WORD_PER_LINE, lines)


def sentence_length_histogram(lines: DataFrame) -> DataFrame:
    """Non-blank sentence pieces per number of ASCII words in them: ``(words, pieces)``.

    Pieces are those of :func:`sentence_count`, so the pieces sum to it; a piece
    of only digits or symbols has 0 words.
    """
    pieces = lines.select(F.explode(F.split("line", "[.!?]", -1)).alias("piece")).where(
        F.col("piece").rlike(r"[^\x00-\x20]")
    )
    return pieces.groupBy(count_matches("piece", ASCII_WORD).alias("words")).agg(
        F.count(F.lit(1)).alias("pieces")
    )


def upper_case_lines(lines: DataFrame) -> DataFrame:
    """Each line uppercased with the full Unicode mapping (ß gives SS): ``(line)``."""
    return lines.select(F.upper("line").alias("line"))
