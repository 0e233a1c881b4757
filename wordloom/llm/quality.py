"""Quality rules of documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores its measurements and one bit per failed
rule, so a policy, which is a set of rules under a version name, is applied later with a bitwise
``and``, and the effect of leaving out any rule is counted from the ledger without reading a text
again. Everything runs as built-in Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rule name and the condition on the measurements under which a document fails it; the place is the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "standard-1": tuple(RULES),
}


def policy_mask(version: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[version])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)``: its measurements and ``failures``, a bit per failed rule.

    - ``n_words``: runs of characters other than ASCII white space; ``word_chars``: characters in them
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier line
    - ``n_repeat_words``: words in runs of three words that occur more than once in the text

    A null text counts as an empty one, which has zero for everything and fails ``few_words``.
    """
    # The arrays are columns of their own, as several expressions read them; Spark then splits a text once.
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = text.select(
        "doc_id",
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.expr(r"transform(filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]'), line -> xxhash64(line))").alias("lines"),
        F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)).alias("words"),
    )
    runs = words.withColumn(
        "runs",
        F.expr("transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> xxhash64(word, words[i + 1], words[i + 2]))"),
    )
    # Few texts need the places of their runs in order, and only if a run repeats.
    sorted_runs = runs.withColumn(
        "sorted",
        F.expr("if(size(array_distinct(runs)) < size(runs), sort_array(transform(runs, (run, i) -> struct(run, i))), array())"),
    )
    starts = sorted_runs.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(sorted, (x, k) -> (k > 0 and x.run = get(sorted, k - 1).run)"
            " or x.run = get(sorted, k + 1).run), x -> x.i))"
        ),
    )
    measured = starts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Each run covers three words, or those up to the start of the next.
        F.expr("aggregate(transform(starts, (at, k) -> least(3, coalesce(get(starts, k + 1) - at, 3))), 0L, (a, b) -> a + b)").alias(
            "n_repeat_words"
        ),
    )
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(ledger: DataFrame, version: str = "standard-1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of a policy."""
    base, all_rules = policy_mask("base"), policy_mask("base") | policy_mask(version)
    failures = F.col("failures")
    return ledger.withColumn("base_failed", failures.bitwiseAND(base) != 0).withColumn(
        "kept", failures.bitwiseAND(all_rules) == 0
    )


def rule_ablations(ledger: DataFrame, version: str = "standard-1") -> DataFrame:
    """``(rule, failed, only_by_this)``: documents that fail each rule of a policy, and those that the
    policy would keep without it. One aggregation by failure bits, whose groups are at most ``2**rules``."""
    mask = policy_mask(version)
    groups = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[version]])
    each = groups.select("failures", "count", F.inline(rules))
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_by_this"),
    )
