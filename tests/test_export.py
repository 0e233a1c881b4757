"""Merged result files and the corpus as text files."""

from __future__ import annotations

import os
import re

import pytest

from conftest import tables_dir
from wordloom import cli
from wordloom.jobs import corpus, export
from wordloom.sinks.text import write_text_files


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_results(spark, scale):
    found = sorted(export.merged_result_export(spark, tables_dir(scale)).collect())
    expected = []
    for name, job in export.MERGED_JOBS.items():
        pairs = [("" if key is None else str(key), value) for key, value in job(spark, tables_dir(scale)).collect()]
        expected += [(name, i + 1, f"{key}\t{int(value)}") for i, (key, value) in enumerate(sorted(pairs, key=lambda p: p[0].encode()))]
    assert [tuple(row) for row in found] == sorted(expected)


def _parts(folder):
    return [open(os.path.join(folder, p), encoding="utf-8", newline="\n").read() for p in os.listdir(folder) if p.startswith("part-")]


@pytest.mark.parametrize("name", ["word_count", "top_frequent_words", "anagram_groups", "total_word_count", "upper_case_lines", "words_per_line"])
def test_every_kind_of_job_offers_a_merged_file(spark, scratch_dir, name):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    for i in range(5):
        with open(os.path.join(source, f"{i}.txt"), "w") as file:
            file.write(f"listen silent word{i} b a\n" * (i + 1))
    merged, split = os.path.join(scratch_dir, "merged"), os.path.join(scratch_dir, "split")
    assert cli.main([name, "--merged", "--text", source, merged]) == 0
    cli.run_text(spark, name, source, split)
    (text,) = _parts(merged)
    assert sorted(text.splitlines()) == sorted("".join(_parts(split)).splitlines()) != []
    if name in ("word_count", "anagram_groups"):
        assert text.splitlines() == sorted(text.splitlines())
    if name == "top_frequent_words":
        assert text.splitlines() == ["a\t15", "b\t15", "listen\t15", "silent\t15", "word\t15"]
    with pytest.raises(Exception):
        cli.run_text(spark, name, source, merged, merged=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corpus_as_text_files(spark, scale):
    files = {}
    for path, offset, line in sorted(corpus.lines(spark, tables_dir(scale)).collect()):
        files.setdefault(path, []).append(line)
    expected = []
    for path, lines in files.items():
        offset = 0
        for part in re.findall(r"[^\r\n]*(?:\r\n|\r|\n)", "".join(f"{line}\n" for line in lines)):
            expected.append((path, offset, part.rstrip("\r\n")))
            offset += len(part.encode())
    assert sorted(map(tuple, export.corpus_text_folder(spark, tables_dir(scale)).collect())) == sorted(expected)


def test_text_files_of_odd_lines(spark, scratch_dir):
    """Line ends inside lines, a byte-order mark and odd paths, all made up for the test."""
    rows = [("/a b/é+%2F=.txt", i, line) for i, line in enumerate(["﻿mark", "", "a\rb\r", "c\nd", "\r\r", "\x0b\x85  "])]
    rows += [("/other", 0, ""), ("/other", 1, "x" * 9000)]
    folder = os.path.join(scratch_dir, "text")
    write_text_files(spark.createDataFrame(rows, "path string, line_offset long, line string"), folder)
    found = sorted(map(tuple, export.read_text_files(spark, folder).collect()))
    lines = ["﻿mark", "", "a", "b", "c", "d", "", "", "\x0b\x85  "]
    offsets = [0, 8, 9, 11, 14, 16, 18, 19, 21]
    assert found == sorted([(rows[0][0], *pair) for pair in zip(offsets, lines)] + [("/other", 0, ""), ("/other", 1, "x" * 9000)])
    with pytest.raises(Exception):
        write_text_files(spark.createDataFrame(rows, "path string, line_offset long, line string"), folder)


def test_many_text_files_share_folders(spark, scratch_dir):
    """Thousands of files need a few folders, not one each; the paths are made up for the test."""
    lines = spark.range(4000).selectExpr("concat('/many/', id div 2, '.gz') as path", "id as line_offset", "cast(id as string) as line")
    folder = os.path.join(scratch_dir, "text")
    write_text_files(lines, folder)
    found = [(len(folders), len(files)) for _, folders, files in os.walk(folder)]
    assert sum(files for _, files in found) == 2000 + len(["_SUCCESS"])
    assert found[0][0] <= 20 and max(files for _, files in found) <= 1000
    expected = [(f"/many/{i // 2}.gz", i % 2 * (len(str(i - 1)) + 1), str(i)) for i in range(4000)]
    assert sorted(map(tuple, export.read_text_files(spark, folder).collect())) == sorted(expected)


def test_a_failed_export_leaves_no_files(spark, scratch_dir):
    lines = spark.range(100).selectExpr("cast(id as string) as path", "id as line_offset", "if(id = 99, raise_error('made up'), 'x') as line")
    folder = os.path.join(scratch_dir, "text")
    with pytest.raises(Exception, match="made up"):
        write_text_files(lines, folder)
    assert os.listdir(folder) == []
