"""Column expressions that cut lines of text into tokens.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``; nothing runs in Python per row. The regular
expressions are Java patterns, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters: the word of the classic word-count jobs.
# Digits, apostrophes and accented letters separate words ("don't" -> don, t).
ASCII_WORD = "[a-zA-Z]+"
ASCII_LETTER = "[a-zA-Z]"

# Maximal runs of Unicode letters (category L) and decimal digits (category Nd).
UNICODE_TOKEN = r"[\p{L}\p{Nd}]+"
UNICODE_LETTER = r"\p{L}"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{Nd}]"

# Maximal runs of ASCII digits; signs and decimal points are not part of them.
DIGIT_RUN = "[0-9]+"

# The characters that Java's String.trim removes: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# White space that separates tokens: space, tab, LF, VT, FF and CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# The stop words dropped by stop_word_filter and top_words_per_file.
STOP_WORDS = tuple(
    "a an and are as at be by for from in is it of on or the to with".split()
)

# The log levels a log line may start with; case matters.
LOG_LEVELS = ("ERROR", "WARN", "INFO", "DEBUG", "FATAL")

VOWELS = "aeiou"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_words(line: Column | str) -> Column:
    """Array of the ASCII words of a line, in order, case kept."""
    return F.regexp_extract_all(col_of(line), F.lit(ASCII_WORD), 0)


def unicode_tokens(line: Column | str) -> Column:
    """Array of the runs of Unicode letters and decimal digits of a line."""
    return F.regexp_extract_all(col_of(line), F.lit(UNICODE_TOKEN), 0)


def letters(line: Column | str) -> Column:
    """Array of the Unicode letters of the lowercased line, one per code point."""
    return F.regexp_extract_all(F.lower(col_of(line)), F.lit(UNICODE_LETTER), 0)


def digit_runs(line: Column | str) -> Column:
    """Array of the runs of ASCII digits of a line, as strings."""
    return F.regexp_extract_all(col_of(line), F.lit(DIGIT_RUN), 0)


def count_matches(line: Column | str, pattern: str) -> Column:
    """Number of non-overlapping matches of ``pattern`` in a line, as a long."""
    return F.regexp_count(col_of(line), F.lit(pattern)).cast("long")


def jtrim(c: Column | str) -> Column:
    """Strip U+0000 to U+0020 from both ends, as Java's String.trim does."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def base_name(path: Column | str) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(col_of(path), "([^/]*)$", 1)


def sorted_letters(word: Column | str) -> Column:
    """The characters of a word sorted ascending: its anagram signature."""
    return F.array_join(F.sort_array(F.split(col_of(word), "")), "")


def as_decimal(digits: Column | str) -> Column:
    """A run of ASCII digits as an exact decimal(38,0); leading zeros ignored.

    Runs longer than 38 significant digits fail the query rather than round.
    """
    return col_of(digits).cast("decimal(38,0)")


# Sentence pieces: a line is cut at every '.', '!' and '?'. A piece counts when
# something other than U+0000-U+0020 remains after trimming. Each match below
# consumes a piece's start (line start or delimiter), its leading blanks and its
# first visible character, so the number of matches is the number of non-blank
# pieces. The possessive quantifier keeps the scan linear.
SENTENCE_START = r"(?:^|[.!?])[\x00-\x20]*+[^.!?\x00-\x20]"

# Pieces holding at least one ASCII word: a piece start followed by a letter.
WORDED_SENTENCE_START = r"(?:^|[.!?])[^.!?a-zA-Z]*+[a-zA-Z]"


def sentence_pieces(line: Column | str) -> Column:
    """Number of non-blank sentence pieces of a line."""
    return count_matches(line, SENTENCE_START)


def worded_sentence_pieces(line: Column | str) -> Column:
    """Number of sentence pieces of a line that hold at least one ASCII word."""
    return count_matches(line, WORDED_SENTENCE_START)
