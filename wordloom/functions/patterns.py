"""Column expressions that pull log levels, addresses and e-mail domains out of lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.functions.text import LOG_LEVELS, WHITESPACE_CLASS, col_of

# A dotted quad: 1-3 ASCII digits, then three groups of '.' and 1-3 digits.
# No range check: 999.1.1.1 matches, and 1234.5.6.7 yields 234.5.6.7.
DOTTED_QUAD = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"

# The text after the first '@' of a whitespace-delimited token, when non-empty.
AFTER_AT = r"@([^ \t\n\x0B\f\r]+)"

# A leveled log line: after trimming U+0000-U+0020 from both ends, the first
# white-space separated part is exactly one level and a non-empty rest follows.
LEVEL_PATTERN = (
    r"(?s)^[\x00-\x20]*+("
    + "|".join(LOG_LEVELS)
    + ")"
    + WHITESPACE_CLASS
    + r".*[^\x00-\x20]"
)


def dotted_quads(line: Column | str) -> Column:
    """Array of the dotted quads of a line, left to right, non-overlapping."""
    return F.regexp_extract_all(col_of(line), F.lit(DOTTED_QUAD), 0)


def email_domains(line: Column | str) -> Column:
    """Array of loosely cleaned e-mail domains found in a line.

    For every token with at least one character after its first '@', the rest
    of the token keeps only ASCII letters and dots and is lowercased:
    ``a@Mail-5.com.`` gives ``mail.com.``, ``c@123`` gives the empty domain.
    """
    rests = F.regexp_extract_all(col_of(line), F.lit(AFTER_AT), 1)
    return F.transform(rests, lambda r: F.lower(F.regexp_replace(r, "[^a-zA-Z.]", "")))


def log_level(line: Column | str) -> Column:
    """The level of a log line, or NULL when the line has none."""
    level = F.regexp_extract(col_of(line), LEVEL_PATTERN, 1)
    return F.when(level != "", level)
