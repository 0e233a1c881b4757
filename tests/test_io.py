"""Text sources and sinks round-trip through fresh folders."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from conftest import tables_dir
from wordloom.sinks.text import write_key_value_text, write_labeled_value, write_lines
from wordloom.sources.current import current_lines
from wordloom.sources.tables import read_table


def _write_files(folder, files):
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)


def _expected_offsets(files):
    out = []
    for name, data in files.items():
        offset = 0
        for raw in data.split(b"\n"):
            if offset >= len(data):
                break
            text = raw[:-1] if raw.endswith(b"\r") else raw
            out.append((name, offset, text.decode("utf-8")))
            offset += len(raw) + 1
    return sorted(out)


def _read_folder(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return parts, [line for p in parts for line in open(p, encoding="utf-8").read().splitlines()]


def test_key_value_sink_writes_in_key_order(spark, scratch_dir):
    lines = current_lines(read_table(spark, tables_dir("sf0.001"), "corpus_lines"))
    from wordloom.operators.frequency import word_count

    counts = word_count(lines)
    out = os.path.join(scratch_dir, "out")
    write_key_value_text(counts, out, single_file=True)
    parts, text = _read_folder(out)
    assert len(parts) == 1
    pairs = [t.split("\t") for t in text]
    words = [w for w, _ in pairs]
    assert words == sorted(words, key=lambda w: w.encode())
    assert sorted((w, int(n)) for w, n in pairs) == sorted(map(tuple, counts.collect()))
    with pytest.raises(Exception):
        write_key_value_text(counts, out)


def test_labeled_and_value_sinks(spark, scratch_dir):
    df = spark.createDataFrame([(13,)], "n long")
    write_labeled_value(df, "total words", os.path.join(scratch_dir, "t"))
    assert _read_folder(os.path.join(scratch_dir, "t"))[1] == ["total words\t13"]
    words = spark.createDataFrame([("a",), ("b",)], "word string")
    write_lines(words, os.path.join(scratch_dir, "w"))
    assert sorted(_read_folder(os.path.join(scratch_dir, "w"))[1]) == ["a", "b"]


def test_a_stream_reads_only_its_own_table(spark, scratch_dir):
    from wordloom.sources.tables import stream_location

    for name in ("app.parquet", "app.parquet_old"):
        spark.range(3).write.parquet(os.path.join(scratch_dir, name))
    assert spark.read.parquet(stream_location(scratch_dir, "app")).count() == 3


def test_a_single_file_is_sorted_after_its_last_exchange(spark, scratch_dir):
    from wordloom.sinks.text import write_key_value_text

    out = os.path.join(scratch_dir, "out")
    rows = spark.range(1000).repartition(8).selectExpr("lpad(cast(id * 7919 % 1000 as string), 4, '0') as k", "id")
    write_key_value_text(rows, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as file:
        keys = [line.split("\t")[0] for line in file]
    assert keys == sorted(keys) and len(keys) == 1000
