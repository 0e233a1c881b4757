"""How each new version of a file rearranged its lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NOWHERE = -(2**60)


def version_pairs(rows: DataFrame) -> DataFrame:
    """``(pair, path, loaded_at, before, lines)`` for each version of a file but its first: the version before
    it, and its number of lines. ``rows`` are different ``(path, loaded_at, line_offset)``."""
    versions = rows.groupBy("path", "loaded_at").agg(F.count(F.lit(1)).alias("lines"))
    before = F.lag("loaded_at").over(Window.partitionBy("path").orderBy("loaded_at"))
    pairs = versions.withColumn("before", before).where("before is not null")
    return pairs.select(F.monotonically_increasing_id().alias("pair"), "path", "loaded_at", "before", "lines")


def lines_of_pairs(uploads: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(pair, inserted, line_offset, line)``: the lines of both versions; ``inserted`` marks the later one."""
    sides = pairs.select("pair", "path", F.explode(F.create_map(F.lit(True), "loaded_at", F.lit(False), "before")).alias("inserted", "loaded_at"))
    return uploads.join(sides, ["path", "loaded_at"]).select("pair", "inserted", "line_offset", "line").distinct()


def shortest_edits(lines: DataFrame) -> DataFrame:
    """``(pair, inserted, line_offset)``: the fewest lines to delete from the earlier version and insert into
    the later one that turn one into the other.

    A task holds 25 bytes for each line of a pair of versions, not the text; lines are told apart by 64-bit
    hashes. Its time grows with the length of the files times the number of edits.
    """
    hashed = lines.select("pair", "inserted", "line_offset", F.xxhash64("line").alias("hash"))
    return hashed.groupBy("pair").applyInArrow(_edits_of_pair, "pair long, inserted boolean, line_offset long")


def rearranged(pairs: DataFrame, edits: DataFrame) -> DataFrame:
    """``(path, loaded_at, kept, moved, added, removed)`` per pair, from edits with their ``line``.

    A line both deleted and inserted has moved.
    """
    texts = edits.groupBy("pair", "line").agg(F.count_if("inserted").alias("new"), F.count_if(~F.col("inserted")).alias("old"))
    changes = texts.groupBy("pair").agg(
        F.sum("new").alias("inserted"), F.sum(F.least("new", "old")).alias("moved"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
    )
    joined = pairs.join(changes, "pair", "left").na.fill(0, ["inserted", "moved", "added", "removed"])
    return joined.select("path", "loaded_at", (F.col("lines") - F.col("inserted")).alias("kept"), "moved", "added", "removed")


def _edits_of_pair(lines: pa.Table) -> pa.Table:
    lines = lines.sort_by("line_offset")
    hashes, inserted = lines["hash"].to_numpy(), lines["inserted"].to_numpy()
    old, new = np.flatnonzero(~inserted), np.flatnonzero(inserted)
    # Lines that only one version has are edits in any case.
    shared_old, shared_new = old[np.isin(hashes[old], hashes[new])], new[np.isin(hashes[new], hashes[old])]
    edited = np.ones(len(hashes), bool)
    for i, j, n in common_runs(hashes[shared_old], hashes[shared_new]):
        edited[shared_old[i:i + n]] = edited[shared_new[j:j + n]] = False
    return lines.select(["pair", "inserted", "line_offset"]).filter(pa.array(edited))


def common_runs(a: np.ndarray, b: np.ndarray):
    """Runs ``(place in a, place in b, length)`` that make up a longest common subsequence.

    Both sequences are split at a point halfway along a shortest edit path, again and again, so memory stays
    in proportion to their length.
    """
    parts = [(0, len(a), 0, len(b))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        head = _same(a[i:i_end], b[j:j_end])
        yield i, j, head
        i, j = i + head, j + head
        tail = _same(a[i:i_end][::-1], b[j:j_end][::-1])
        i_end, j_end = i_end - tail, j_end - tail
        yield i_end, j_end, tail
        if i < i_end and j < j_end:
            x, y = _halfway(a[i:i_end], b[j:j_end])
            parts += [(i, i + x, j, j + y), (i + x, i_end, j + y, j_end)]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many items at the start of both sequences are equal."""
    most, at, step = min(len(a), len(b)), 0, 16
    while at < most:
        differs = a[at:min(at + step, most)] != b[at:min(at + step, most)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, step * 4
    return most


def _halfway(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """A point that a shortest edit path passes halfway, searched from both ends at once.

    ``ahead`` and ``behind`` hold the furthest place in ``a`` on each diagonal that so many edits can reach.
    """
    ahead = behind = np.zeros(1, np.int64)
    while True:
        ahead = _one_more_edit(a, b, ahead)
        met = _meeting(ahead, behind, len(a), len(b))
        if met is not None:
            return ahead[met], ahead[met] - _diagonals(ahead)[met]
        behind = _one_more_edit(a[::-1], b[::-1], behind)
        met = _meeting(behind, ahead, len(a), len(b))
        if met is not None:
            return len(a) - behind[met], len(b) - behind[met] + _diagonals(behind)[met]


def _diagonals(reached: np.ndarray) -> np.ndarray:
    """Place in ``a`` minus place in ``b``: every second number, as each edit changes it by one."""
    return np.arange(1 - len(reached), len(reached), 2)


def _one_more_edit(a: np.ndarray, b: np.ndarray, reached: np.ndarray) -> np.ndarray:
    x = np.full(len(reached) + 1, _NOWHERE)
    diagonals = _diagonals(x)
    x[1:] = np.where(reached < len(a), reached + 1, _NOWHERE)
    x[:-1] = np.maximum(x[:-1], np.where(reached - diagonals[:-1] <= len(b), reached, _NOWHERE))
    going = np.flatnonzero(x >= 0)
    for _ in range(8):  # most runs of equal lines off the path are short
        going = going[(x[going] < len(a)) & (x[going] - diagonals[going] < len(b))]
        going = going[a[x[going]] == b[x[going] - diagonals[going]]]
        if not len(going):
            return x
        x[going] += 1
    for i in going:
        x[i] += _same(a[x[i]:], b[x[i] - diagonals[i]:])
    return x


def _meeting(one: np.ndarray, other: np.ndarray, n: int, m: int) -> int | None:
    """Where ``one`` has reached or passed ``other``, which comes from the opposite end."""
    total = n - m + len(one) + len(other) - 2
    if total % 2:
        return None  # they are on different diagonals
    total //= 2
    first, last = max(0, total - len(other) + 1), min(len(one) - 1, total)
    if first > last:
        return None
    met = one[first:last + 1] + other[total - last:total - first + 1][::-1] >= n
    return first + int(met.argmax()) if met.any() else None
