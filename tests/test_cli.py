"""The command line refuses wrong argument counts and writes text output."""

from __future__ import annotations

import os

import pytest

from conftest import tables_dir
from wordloom import cli


def test_wrong_argument_counts_are_refused(capsys):
    assert cli.main([]) == 2
    assert cli.main(["word_count", "in"]) == 2
    assert cli.main(["word_count", "in", "out", "5"]) == 2
    assert cli.main(["no_such_job", "in", "out"]) == 2
    assert "usage" in capsys.readouterr().err


def test_runs_a_job(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    cli.run(spark, "top_frequent_words", tables_dir("sf0.001"), out, 3)
    text = [line for p in sorted(os.listdir(out)) if p.startswith("part-")
            for line in open(os.path.join(out, p)).read().splitlines()]
    assert [t.split("\t")[0] for t in text] == ["the", "of", "and"]


def test_parse_job_writes_parsed_and_rejected(spark, scratch_dir):
    out = os.path.join(scratch_dir, "parsed")
    cli.run(spark, "parse_salary_lines", tables_dir("sf0.001"), out)
    parsed = spark.read.parquet(os.path.join(out, "parsed"))
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    from wordloom.jobs import keyed

    assert parsed.count() == keyed.parse_salary_lines(spark, tables_dir("sf0.001")).count()
    assert rejected.count() == keyed.salary_line_validation(spark, tables_dir("sf0.001")).count()
    assert rejected.where("reason IS NULL").count() == 0


def test_keyed_job_reports_left_out_lines(spark, scratch_dir, capsys):
    cli.run(spark, "max_salary", tables_dir("sf0.001"), os.path.join(scratch_dir, "max"))
    assert "left out" in capsys.readouterr().err


def test_sorted_jobs_keep_their_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "groups")
    cli.run(spark, "anagram_groups", tables_dir("sf0.001"), out)
    text = [line for p in sorted(os.listdir(out)) if p.startswith("part-")
            for line in open(os.path.join(out, p), encoding="utf-8").read().splitlines()]
    pairs = [tuple(t.split("\t")) for t in text]
    assert pairs == sorted(pairs, key=lambda p: (p[0].encode(), p[1].encode()))


def _lines(folder):
    return [line for p in sorted(os.listdir(folder)) if p.startswith("part-")
            for line in open(os.path.join(folder, p), encoding="utf-8").read().splitlines()]


@pytest.mark.parametrize("name", sorted(cli.JOBS))
def test_every_job_writes_its_text(spark, scratch_dir, name):
    out = os.path.join(scratch_dir, name)
    cli.run(spark, name, tables_dir("sf0.001"), out)
    text = _lines(out)
    job = cli.JOBS[name]
    if job.style == "label":
        assert len(text) == 1 and text[0].startswith(job.label + "\t")
    elif job.style == "keyed" and text:
        first = [t.split("\t")[0] for t in text]
        if name in ("word_length_count",):
            assert [int(x) for x in first] == sorted(int(x) for x in first)
        else:
            assert first == sorted(first, key=lambda w: w.encode())


def test_text_mode_runs_on_plain_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(src, "sub"))
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("Hadoop powers big data applications.\n")
    with open(os.path.join(src, "sub", "b.txt"), "w") as fh:
        fh.write("MapReduce is a powerful tool in distributed computing.\n")
    cli.run_text(spark, "total_word_count", src, os.path.join(scratch_dir, "tw"))
    assert _lines(os.path.join(scratch_dir, "tw")) == ["total words\t13"]
    cli.run_text(spark, "top_frequent_words", src, os.path.join(scratch_dir, "top"), 2)
    assert _lines(os.path.join(scratch_dir, "top")) == ["a\t1", "applications\t1"]
    temps = os.path.join(scratch_dir, "temps")
    os.makedirs(temps)
    with open(os.path.join(temps, "t.csv"), "w") as fh:
        # A header and an empty value, made up for the test, are left out.
        fh.write("year,temp\n2010,45\n2010,38\n2011,41\n2011,50\n2012,29\n2012,44\n2012,\n")
    cli.run_text(spark, "max_temperature", temps, os.path.join(scratch_dir, "max"))
    assert _lines(os.path.join(scratch_dir, "max")) == ["2010\t45", "2011\t50", "2012\t44"]


def test_text_mode_argument_counts():
    assert cli.main(["word_count", "--text", "in"]) == 2
    assert cli.main(["word_count_single_file_export", "--text", "in", "out"]) == 2


def test_stateful_jobs_resume_from_their_state(spark, scratch_dir):
    table = os.path.join(tables_dir("sf0.001"), "corpus_lines.parquet")
    state = os.path.join(scratch_dir, "state")
    first = cli.STATEFUL_JOBS["incremental_word_count"](spark, table, state)
    again = cli.STATEFUL_JOBS["incremental_word_count"](spark, table, state)
    assert sorted(first.collect()) == sorted(again.collect())
    counts = cli.STATEFUL_JOBS["streaming_log_level_count"](
        spark, os.path.join(tables_dir("sf0.001"), "app_log_lines.parquet"), os.path.join(scratch_dir, "s")
    )
    assert counts.count() > 0
    assert cli.main(["corpus_snapshot_refresh", table]) == 2
