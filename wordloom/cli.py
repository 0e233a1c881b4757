"""Command line: run one job over a folder of tables and write its text output.

    python -m wordloom.cli JOB [--merged] INPUT_TABLES_DIR OUTPUT_DIR [K]
    python -m wordloom.cli JOB [--merged] --text INPUT_TEXT OUTPUT_DIR [K]
    python -m wordloom.cli STATEFUL_JOB INPUT_TABLE STATE_DIR

The output folder must not exist. Results are written as ``key<TAB>value``
lines in key order, as ``label<TAB>value`` for one-number results, or as bare
values for jobs that return words or lines. ``K`` is accepted by the top-k jobs
only. The keyed aggregates report how many lines they left out;
``parse_reading_lines`` and ``parse_salary_lines`` write the typed rows and the
rejected lines as two Parquet tables, ``parsed`` and ``rejected``.

With ``--merged`` the result is one text file instead of one per task. With ``--text`` the input is a plain text file or a folder tree of them, read
as lines with their byte offsets, and the job's operator runs on those lines
directly. Stateful jobs (the streams, the snapshot refresh and the incremental
word count) take the table's location and a state folder; each run resumes
from the state, processes what is new, and leaves the results in the state
folder. A wrong argument count prints the usage and exits with status 2.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.jobs import corpus, keyed, logs
from wordloom.jobs.export import export_word_count, write_merged
from wordloom.operators import frequency, perfile, ranking, stats
from wordloom.operators import keyed as keyed_ops
from wordloom.operators import logs as logs_ops
from wordloom.session import build_session
from wordloom.sinks.text import write_key_value_text, write_labeled_value, write_lines
from wordloom.sources.tables import READING_LINES, SALARY_LINES, exact_glob
from wordloom.sources.text_files import read_lines_with_offset
from wordloom.streaming import bursts
from wordloom.streaming import jobs as streams
from wordloom.tables.incremental import refresh_word_count
from wordloom.tables.snapshot import refresh_snapshot


@dataclass(frozen=True)
class Job:
    run: Callable[..., DataFrame]
    style: str = "keyed"  # keyed, sorted (already in output order), label or lines
    label: str = ""
    takes_k: bool = False
    parses: str | None = None  # the keyed table whose left-out lines are reported
    order: tuple[str, ...] = ()  # of a sorted result; with a minus, greatest first


JOBS: dict[str, Job] = {
    # Keyed frequency results, written in key order.
    "word_count": Job(corpus.word_count),
    "case_insensitive_word_count": Job(corpus.case_insensitive_word_count),
    "word_length_count": Job(corpus.word_length_count),
    "character_count": Job(corpus.character_count),
    "first_letter_count": Job(corpus.first_letter_count),
    "last_letter_count": Job(corpus.last_letter_count),
    "vowel_consonant_count": Job(corpus.vowel_consonant_count),
    "reverse_word_count": Job(corpus.reverse_word_count),
    "even_odd_word_lengths": Job(corpus.even_odd_word_lengths),
    "bigram_count": Job(corpus.bigram_count),
    "palindromes": Job(corpus.palindromes),
    "stop_word_filter": Job(corpus.stop_word_filter),
    "repeated_words": Job(corpus.repeated_words),
    "words_ending_with_s": Job(corpus.words_ending_with_s),
    "alphabetical_word_sort": Job(corpus.alphabetical_word_sort, style="sorted", order=("word",)),
    "anagram_groups": Job(corpus.anagram_groups, style="sorted", order=("signature", "word")),
    "email_domain_count": Job(corpus.email_domain_count),
    "word_count_per_file": Job(corpus.word_count_per_file),
    "total_words_per_file": Job(corpus.total_words_per_file),
    "lines_per_file": Job(corpus.lines_per_file),
    "words_per_line": Job(corpus.words_per_line),
    "longest_word_per_line": Job(corpus.longest_word_per_line),
    "numbers_per_line": Job(corpus.numbers_per_line),
    "most_frequent_word": Job(corpus.most_frequent_word),
    "top_frequent_words": Job(corpus.top_frequent_words, style="sorted", takes_k=True, order=("-n", "word")),
    # One number under a label.
    "line_count": Job(corpus.line_count, "label", "total lines"),
    "total_word_count": Job(corpus.total_word_count, "label", "total words"),
    "distinct_word_count": Job(corpus.distinct_word_count, "label", "distinct words"),
    "average_word_length": Job(corpus.average_word_length, "label", "average word length"),
    "sentence_count": Job(corpus.sentence_count, "label", "sentences"),
    "average_words_per_sentence": Job(corpus.average_words_per_sentence, "label", "average words per sentence"),
    "space_punctuation_count": Job(corpus.space_punctuation_count, "label", "spaces and punctuation"),
    "words_starting_with_vowel": Job(corpus.words_starting_with_vowel, "label", "words starting with vowel"),
    "capitalized_word_count": Job(corpus.capitalized_word_count, "label", "capitalized words"),
    "consonant_ending_word_count": Job(corpus.consonant_ending_word_count, "label", "words ending with consonant"),
    "words_with_two_vowels": Job(corpus.words_with_two_vowels, "label", "words with two or more vowels"),
    "sum_numbers": Job(corpus.sum_numbers, "label", "sum of numbers"),
    "average_number": Job(corpus.average_number, "label", "average number value"),
    "max_number": Job(corpus.max_number, "label", "max number"),
    # Values only.
    "longest_words": Job(corpus.longest_words, "lines"),
    "shortest_words": Job(corpus.shortest_words, "lines"),
    "upper_case_lines": Job(corpus.upper_case_lines, "lines"),
    # Keyed numeric records.
    "max_temperature": Job(keyed.max_temperature, parses=READING_LINES),
    "min_temperature": Job(keyed.min_temperature, parses=READING_LINES),
    "average_temperature": Job(keyed.average_temperature, parses=READING_LINES),
    "temperature_summary_by_year": Job(keyed.temperature_summary_by_year, parses=READING_LINES),
    "average_salary": Job(keyed.average_salary, parses=SALARY_LINES),
    "max_salary": Job(keyed.max_salary, parses=SALARY_LINES),
    "total_salary": Job(keyed.total_salary, parses=SALARY_LINES),
    "salary_summary_by_dept": Job(keyed.salary_summary_by_dept, parses=SALARY_LINES),
    # Logs.
    "log_level_count": Job(logs.log_level_count),
    "ip_address_count": Job(logs.ip_address_count),
}

USAGE = "usage: python -m wordloom.cli JOB [--merged] [--text] INPUT OUTPUT_DIR [K] | STATEFUL_JOB INPUT_TABLE STATE_DIR"

KEYED_OPERATORS = {
    "max_temperature": ("year", ["maximum"]),
    "min_temperature": ("year", ["minimum"]),
    "average_temperature": ("year", ["average"]),
    "temperature_summary_by_year": ("year", list(keyed_ops.AGGREGATES)),
    "average_salary": ("dept", ["average"]),
    "max_salary": ("dept", ["maximum"]),
    "total_salary": ("dept", ["total"]),
    "salary_summary_by_dept": ("dept", list(keyed_ops.AGGREGATES)),
}


def text_operator(name: str) -> Callable[..., DataFrame]:
    """The operator of job ``name`` as a function of a lines DataFrame."""
    if name in KEYED_OPERATORS:
        key, aggs = KEYED_OPERATORS[name]
        return lambda lines: keyed_ops.aggregate_by_key(keyed_ops.parse_key_value(lines, key, "value"), aggs, key=key)
    if name == "count_words_by_length":
        return lambda lines: frequency.count_tokens_by(lines, key=lambda w: F.length(w).cast("long"))
    for module in (frequency, stats, perfile, ranking, logs_ops):
        op = getattr(module, name, None)
        if callable(op):
            return op
    raise KeyError(name)


# Jobs that write tables rather than text: the parsed rows and quarantine of a keyed table.
PARSE_JOBS = {"parse_reading_lines": READING_LINES, "parse_salary_lines": SALARY_LINES}
SPECIAL_JOBS = ("word_count_single_file_export", "parse_access_log_lines", *PARSE_JOBS)


def _stream(fn):
    return lambda spark, source, state: fn(spark, exact_glob(source), state)


def _refresh(fn):
    return lambda spark, table, state: fn(spark, spark.read.parquet(table), state)


# Jobs that keep state across runs: INPUT_TABLE STATE_DIR.
STATEFUL_JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "streaming_log_level_count": _stream(streams.log_level_count_stream),
    "streaming_word_count": _stream(streams.word_count_stream),
    "log_level_count_hourly_stream": _stream(streams.log_level_count_hourly_stream),
    "ip_hits_per_hour_stream": _stream(streams.ip_hits_per_hour_stream),
    "request_burst_alerts": _stream(bursts.request_burst_alerts),
    "corpus_snapshot_refresh": _refresh(refresh_snapshot),
    "incremental_word_count": _refresh(refresh_word_count),
}


def run_text(spark: SparkSession, name: str, text_input: str, output: str, k: int | None = None, merged: bool = False) -> None:
    """Run job ``name`` over plain text files and write its text output to ``output``."""
    job = JOBS[name]
    lines = read_lines_with_offset(spark, text_input, recursive=True)
    op = text_operator(name)
    df = op(lines, k) if (job.takes_k and k is not None) else op(lines)
    _write(df, job, output, merged)
    if job.parses:
        _report_left_out(keyed_ops.rejected_lines(lines).count(), text_input)


def _report_left_out(count: int, source: str) -> None:
    print(f"{count} lines of {source} left out; the validation jobs list them", file=sys.stderr)


def _write(df: DataFrame, job: Job, output: str, merged: bool) -> None:
    if job.style in ("label", "lines"):
        df = df.coalesce(1) if merged else df
        if job.style == "label":
            write_labeled_value(df, job.label, output)
        else:
            write_lines(df, output)
    elif job.style == "sorted":
        order = [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in job.order] if merged else []
        write_key_value_text(df, output, order=order, single_file=merged)
    elif merged:
        write_merged(df, output)
    else:
        write_key_value_text(df, output, order=[c for c in df.columns[:-1]] or None)


def run(spark: SparkSession, name: str, tables_dir: str, output: str, k: int | None = None, merged: bool = False) -> None:
    """Run job ``name`` over ``tables_dir`` and write its text output to ``output``."""
    if name == "word_count_single_file_export":
        export_word_count(spark, tables_dir, output)
        return
    if name == "parse_access_log_lines":
        logs.write_requests(spark, tables_dir, output)
        return
    if name in PARSE_JOBS:
        keyed.write_parsed_and_rejected(spark, tables_dir, PARSE_JOBS[name], output)
        return
    job = JOBS[name]
    df = job.run(spark, tables_dir, k) if (job.takes_k and k is not None) else job.run(spark, tables_dir)
    _write(df, job, output, merged)
    if job.parses:
        _report_left_out(keyed.rejected_count(spark, tables_dir, job.parses), job.parses)


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args and args[0] in STATEFUL_JOBS:
        if len(args) != 3:
            print(USAGE, file=sys.stderr)
            return 2
        spark = build_session(app_name=f"wordloom-{args[0]}")
        result = STATEFUL_JOBS[args[0]](spark, args[1], args[2])
        print(f"{args[0]}: {result.count()} rows in the current result", file=sys.stderr)
        return 0
    options = set()
    while args[1:2] and args[1] in ("--text", "--merged"):
        options.add(args.pop(1))
    text, merged = "--text" in options, "--merged" in options
    known = (args[0] in JOBS) if options else (args[0] in JOBS or args[0] in SPECIAL_JOBS) if args else False
    if not known:
        print(USAGE, file=sys.stderr)
        print("jobs: " + " ".join(sorted([*JOBS, *SPECIAL_JOBS, *STATEFUL_JOBS])), file=sys.stderr)
        return 2
    takes_k = args[0] in JOBS and JOBS[args[0]].takes_k
    if len(args) not in ((3, 4) if takes_k else (3,)):
        print(USAGE, file=sys.stderr)
        return 2
    k = int(args[3]) if len(args) == 4 else None
    spark = build_session(app_name=f"wordloom-{args[0]}")
    (run_text if text else run)(spark, args[0], args[1], args[2], k, merged)
    return 0


if __name__ == "__main__":
    sys.exit(main())
