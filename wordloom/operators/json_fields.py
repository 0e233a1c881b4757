"""The fields of log lines written as JSON, whatever fields they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A string without escaped quotes, or a number. A number becomes the string ``digits|`` and a string ``|text``.
_TOKEN = r'"([^"]*+)"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)'
_NUMBER_AS_NAME = r'"[^"|]++\|"[ \t\n\r]*+:'


def starts_json(line: str = "line") -> Column:
    """True for lines whose first character other than white space is ``{``."""
    return F.col(line).rlike(r"^[ \t\n\r]*+\{")


def with_members(lines: DataFrame) -> DataFrame:
    """Add ``members``, the ``(field, kind, text, json)`` of the object that each JSON ``line`` is.

    It is null if the line isn't exactly one JSON object, or if any object in it has a name twice. ``text``
    is a string's text, and null for other kinds. The parser would round long numbers, so they pass it as
    marked strings and keep all their digits.
    """
    # Backslashes and quotes within strings, as code points: every quote left begins or ends a string.
    plain = F.replace(F.replace("line", F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marked = F.regexp_replace(plain, _TOKEN, '"$2|$1"')
    # The end mark is no marked string, so it is found in second place only if the line is one whole value.
    parsed = F.when(~marked.rlike(_NUMBER_AS_NAME), F.try_parse_json(F.concat(F.lit("["), marked, F.lit(',"end"]'))))
    whole = F.try_variant_get("parsed", "$[1]", "string") == "end"
    members = F.when(whole, F.map_entries(F.try_variant_get("parsed", "$[0]", "map<string,variant>")))
    return lines.withColumn("parsed", parsed).withColumn("members", F.transform(members, _member)).drop("parsed")


def _member(entry: Column) -> Column:
    value = F.to_json(entry["value"])
    numbers_back = F.regexp_replace(value, r'(?<!\\)"([-0-9][^"|]*+)\|"', "$1")
    json = F.regexp_replace(numbers_back, r'(?<!\\)"\|', '"')
    first = F.substring(json, 1, 1)
    kind = (
        F.when(first == '"', "string").when(first == "{", "object").when(first == "[", "array")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number")
    )
    text = F.when(first == '"', F.substring(F.try_variant_get(entry["value"], "$", "string"), 2, 2**31 - 1))
    return F.struct(F.substring(entry["key"], 2, 2**31 - 1).alias("field"), kind.alias("kind"), text.alias("text"), json.alias("json"))
