"""Personal data in texts: fixed patterns, and a span classifier trained without labels.

E-mail addresses, IPv4 addresses, payment cards and phone numbers follow strict patterns with a check of
their digits. Access codes and long numbers do not, so several simple labelers vote on each candidate:
regular expressions for its form, gazetteers for its name and for known samples, and its context. None is
reliable. Expectation-maximisation estimates from how they agree how often each of them is right, which
gives every candidate a probability. A final classifier learns from these which forms and neighbours mark
personal data, and also decides where every labeler is silent.

Everything runs as built-in Spark SQL functions. Only counts per combination of votes and features, whose
number is bounded, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Possessive quantifiers and the look-behinds keep long runs without a match from taking quadratic time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
CODE = r"(?<![A-Za-z0-9+/_=.@%-])[A-Za-z0-9+/_=-]{16,}+(?![@.%])"

#: Kinds of spans in the order in which they are listed at the same place.
KINDS = ("email", "ip", "card", "phone", "code", "number")
#: Names that stand before access codes and personal numbers.
NAMES = "token|key|secret|password|passwd|pwd|auth|bearer|credential|account|card|iban|konto|compte|cuenta|passport|ssn"
#: Beginnings of values that documentation uses as examples.
SAMPLES = "0123456789|1234567890|deadbeef|example|sample|x{8}|0{8}"

DIGITS = "regexp_replace(c.value, '[^0-9]', '')"

#: What each labeler votes on a candidate ``c``: 1 for personal data, -1 against, 0 if it is silent.
LABELERS = {
    "hexadecimal": "if(c.value rlike '^[0-9a-fA-F]{32,}$', 1, 0)",
    "wrong_check_digit": "if(c.value rlike '[A-Za-z]', 0, -1)",
    "made_of_words": "if(c.value rlike '(^|[-+/_=])[A-Za-z]{4,}($|[-+/_=])', -1, 0)",
    "named": f"if(c.before rlike '(?i)({NAMES})[^A-Za-z0-9]*$', 1, 0)",
    "sample": f"if(c.value rlike '^(?i)({SAMPLES})', -1, 0)",
    "assigned": "if(c.before rlike '[=:] *[\"\\']?$', 1, 0)",
    "in_address": "if(c.before rlike '[/?&#.]$', -1, 0)",
    "near_others": "if(size(base) > 0, 1, 0)",
}

#: What the final classifier sees of a candidate: its form and the characters around it.
FEATURES = {
    "kind": "c.kind",
    "length": "least(length(c.value) div 8, 9)",
    "digits": f"10 * length({DIGITS}) div length(c.value)",
    "characters": "concat(c.value rlike '[a-z]', c.value rlike '[A-Z]', c.value rlike '[-+/_=]')",
    "left": "regexp_extract(c.before, '([^A-Za-z0-9 ]?) *$', 1) in ('\"', '=', ':', '\\'')",
    "right": "c.after rlike '^[A-Za-z0-9]'",
}


@dataclass
class SpanModel:
    """The log odds of a candidate, what each value of its features adds to them, and how reliable each
    labeler is: its chance of a vote for personal data, and of one against anything else."""

    prior: float = 0.0
    weights: dict[tuple[str, str], float] = field(default_factory=dict)
    reliability: dict[str, tuple[float, float]] = field(default_factory=dict)


def train_spans(docs: DataFrame, rounds: int = 50) -> SpanModel:
    """Learn from the texts of ``docs (text)`` which candidates are personal data. Without any candidate,
    the model finds none later."""
    votes = [F.expr(vote).alias(name) for name, vote in LABELERS.items()]
    features = [F.expr(value).cast("string").alias(f"is_{name}") for name, value in FEATURES.items()]
    candidates = _candidates(docs.select("text")).select("base", F.explode("candidates").alias("c"))
    rows = candidates.select(*votes, *features).groupBy(*LABELERS, *[f"is_{name}" for name in FEATURES]).count().collect()
    counts = [row["count"] for row in rows]

    def total(likely: list[float], of: Callable[[Row], bool] = lambda row: True) -> tuple[float, float]:
        """Expected candidates that are personal data, and that are not."""
        some = [(p * n, n) for p, n, row in zip(likely, counts, rows) if of(row)]
        yes = sum(x for x, _ in some)
        return yes, sum(n for _, n in some) - yes

    model = SpanModel()
    likely = [1 / (1 + math.exp(-sum(row[name] for name in LABELERS))) for row in rows]
    for _ in range(rounds if rows else 0):
        yes, no = total(likely)
        odds = [0.0] * len(rows)  # with odds that follow the votes, one class can end up with all candidates
        for name in LABELERS:
            # A silent labeler is no evidence. Each vote is imagined a few times more on the side it speaks for.
            right, wrong = total(likely, lambda row: row[name] == 1)
            missed, refused = total(likely, lambda row: row[name] == -1)
            weight = {
                1: math.log((right + 3) / (yes + 4)) - math.log((wrong + 1) / (no + 4)), 0: 0.0,
                -1: math.log((missed + 1) / (yes + 4)) - math.log((refused + 3) / (no + 4)),
            }
            model.reliability[name] = (right + 3) / (yes + 4), (refused + 3) / (no + 4)
            odds = [o + weight[row[name]] for o, row in zip(odds, rows)]
        likely = [1 / (1 + math.exp(-max(min(o, 30), -30))) for o in odds]

    yes, no = total(likely)
    model.prior = math.log((yes + 1) / (no + 1))
    for name in FEATURES:
        for value in {row[f"is_{name}"] for row in rows}:
            one, other = total(likely, lambda row: row[f"is_{name}"] == value)
            model.weights[name, value] = math.log((one + 1) / (yes + 2)) - math.log((other + 1) / (no + 2))
    return model


def personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``(doc_id, base, added)`` for every row of ``docs (doc_id, text)``: arrays of ``(start, kind, stop)``.

    ``base`` has what the fixed patterns find and ``added`` what the classifier adds, both in order. ``kind``
    is a place in ``KINDS``. Places count characters from 0, and ``stop`` is the one behind the span. A null
    text is an empty one.
    """
    odds = [f"double('{model.prior}')"] if model.weights else ["-1"]
    for name, value in FEATURES.items():
        weights = ", ".join(f"'{v}', double('{weight}')" for (feature, v), weight in model.weights.items() if feature == name)
        odds += [f"coalesce(map({weights})[string({value})], 0)"] if weights else []
    added = f"array_sort(transform(filter(candidates, c -> {' + '.join(odds)} > 0), c -> {_span('c.kind', 'c')}))"
    return _candidates(docs.select("doc_id", "text")).select("doc_id", "base", F.expr(added).alias("added"))


def _candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` spans and ``candidates (kind, value, stop, before, after)`` for its text."""
    found = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumns({
        # The first test spares most texts the search.
        "email": _matches("text like '%@%'", EMAIL),
        "ip": _matches("text rlike '[0-9][.][0-9]'", IP),
        "digits": _matches("text rlike '[0-9][ -]?[0-9]'", CARD),
        "phone": _matches("text rlike '[+][0-9]'", PHONE),
        "code": _matches("text rlike '[0-9]'", CODE),
    })
    byte = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = DIGITS.replace("c.", "x.")
    # From the right, every second digit is doubled, and the digits of the product are added up.
    doubled = f"int(substring('01234567890246813579', 1 + int(substring({digits}, -i, 1)) + if(i % 2 = 0, 10, 0), 1))"
    card = f"length({digits}) between 12 and 19 and aggregate(sequence(1, length({digits})), 0, (sum, i) -> sum + {doubled}) % 10 = 0"
    tests = {
        "email": "true",
        "ip": f"x.value rlike '^{byte}([.]{byte}){{3}}$'",
        "card": card,
        "phone": f"length({digits}) between 9 and 15",
        "code": "x.value rlike '[0-9]' and x.value rlike '[A-Za-z]'",
        # Digits whose check digit is wrong, unless they belong to a phone number, a code or an address.
        "number": f"length({digits}) >= 8 and not ({card}) and x.before not rlike '[A-Za-z+._%()/=-]$' and x.after not rlike '^[A-Za-z@_%(/=]'",
    }
    spans = [f"filter({dict(card='digits', number='digits').get(kind, kind)}, x -> {test})" for kind, test in tests.items()]
    base = [f"transform({kept}, x -> {_span(kind, 'x')})" for kind, kept in enumerate(spans[:4])]
    others = [f"transform({kept}, x -> struct({kind} as kind, x.value, x.stop, x.before, x.after))" for kind, kept in enumerate(spans) if kind > 3]
    return found.select(
        *[F.col(c) for c in docs.columns if c != "text"],
        F.expr(f"array_sort(concat({', '.join(base)}))").alias("base"),
        F.expr(f"concat({', '.join(others)})").alias("candidates"),
    )


def _span(kind: int | str, match: str) -> str:
    return f"struct({match}.stop - length({match}.value) as start, {kind} as kind, {match}.stop as stop)"


def _matches(test: str, pattern: str) -> Column:
    """The matches of a pattern in texts that pass a test, with where they stop and the characters around.

    A match stops where the gaps and matches before it end. These are summed up in blocks, as adding each to
    a growing array would take quadratic time. A value that a lambda function uses again and again is bound
    to a name by an array of its own, since Spark would compute it for each use.
    """
    sums = "aggregate(sequence(0, (size(steps) - 1) div 64), array(0), (sums, b) -> concat(sums, array(sums[b] + aggregate(slice(steps, 64 * b + 1, 64), 0, (sum, x) -> sum + x))))"
    stop = "sums[i div 64] + aggregate(slice(steps, i - i % 64 + 1, i % 64 + 1), 0, (sum, x) -> sum + x)"
    return F.expr(f"""if({test}, flatten(
        transform(array(struct(split(text, r"{pattern}", -1) as gaps, regexp_extract_all(text, r"({pattern})", 1) as found)), m -> flatten(
        transform(array(transform(m.found, (value, i) -> length(m.gaps[i]) + length(value))), steps -> flatten(
        transform(array({sums}), sums ->
        transform(m.found, (value, i) -> struct(value, {stop} as stop, right(m.gaps[i], 40) as before, left(m.gaps[i + 1], 40) as after)))))))), array())""")
