"""Text sinks: ``key<TAB>value`` lines, values only, and labeled scalars.

Every writer refuses an output folder that already exists (Spark's
``errorifexists`` mode), so a job never mixes its output with an older run.
Sorted output is range-partitioned and sorted in parallel; the part files
are in key order one after the other.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Files that share a subfolder. Spark lists subfolders in parallel.
FILES_PER_FOLDER = 1000


def as_text(c: Column) -> Column:
    """A value as output text; NULL becomes the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def write_key_value_text(df: DataFrame, path: str, order: Sequence[str | Column] | None = None,
                         single_file: bool = False) -> None:
    """Write all columns of ``df``, joined by tabs, in key order to a new folder.

    Rows are sorted by ``order`` (default: all columns but the last) unless ``order`` is an empty list,
    in which case the existing order is kept. With ``single_file`` the already aggregated rows go to one
    task, which sorts them and writes one part file; a sort after the last exchange is the only order that
    Spark guarantees in a file.
    """
    keys = list(df.columns[:-1]) if order is None else list(order)
    if single_file:
        df = df.repartition(1).sortWithinPartitions(*keys) if keys else df.coalesce(1)
    elif keys:
        df = df.orderBy(*keys)
    lines = df.select(F.concat_ws("\t", *[as_text(F.col(c)) for c in df.columns]).alias("value"))
    lines.write.mode("errorifexists").text(path)


def write_labeled_value(df: DataFrame, label: str, path: str) -> None:
    """Write a one-row, one-column result as ``label<TAB>value``."""
    (value,) = df.columns
    df.select(F.concat_ws("\t", F.lit(label), as_text(F.col(value))).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def write_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one column's values, one per text line, with no key; no shuffle."""
    c = column or df.columns[0]
    df.select(as_text(F.col(c)).alias("value")).write.mode("errorifexists").text(path)


def write_text_files(lines: DataFrame, path: str) -> None:
    """Write ``lines (path, line_offset, line)`` as one text file per path below a new folder ``path``.

    A file is named after its path, as ``file_name`` says. It is sorted and written by one task, as it cannot be
    put together from parts. Many files share a subfolder, so that they are quick to write and to list. Subfolders
    appear when all tasks have succeeded, and only those of the tasks that did. ``path`` must be shared by the
    cluster and reachable by Arrow's file systems (a local path or HDFS).
    """
    system, folder = _location(path)
    if system.get_file_info(folder).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already")
    unfinished = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    system.create_dir(unfinished, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _location(path)
        names, count, written, file = [], 0, None, None
        for batch in batches:
            texts = iter(batch.column("line").to_pylist())
            for of_path, group in groupby(batch.column("path").to_pylist()):
                if of_path != written:
                    if file:
                        file.close()
                    if count % FILES_PER_FOLDER == 0:
                        names.append(uuid.uuid4().hex)
                        system.create_dir(f"{unfinished}/{names[-1]}")
                    file = system.open_output_stream(f"{unfinished}/{names[-1]}/{file_name(of_path)}")
                    written, count = of_path, count + 1
                file.write(b"".join(line + b"\n" for _, line in zip(group, texts)))
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["name"])

    text = F.coalesce(F.col("line").cast("binary"), F.lit(b""))
    ordered = lines.select(as_text(F.col("path")).alias("path"), "line_offset", text.alias("line"))
    ordered = ordered.repartition("path").sortWithinPartitions("path", "line_offset").select("path", "line")
    try:
        for number, (name,) in enumerate(ordered.mapInArrow(write, "name string").collect()):
            system.move(f"{unfinished}/{name}", f"{folder}/part-{number:05d}")
    finally:
        system.delete_dir(unfinished)
    system.open_output_stream(f"{folder}/_SUCCESS").close()


def file_name(path: str) -> str:
    """``=``, the path with special characters as in a URL, and ``.txt``.

    The first character keeps readers from taking the file for a hidden one, the ending from decompressing it.
    """
    return "=" + re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{}\[\]^]", lambda c: f"%{ord(c[0]):02X}", path) + ".txt"


def _location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)
