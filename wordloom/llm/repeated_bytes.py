"""Removal of long byte strings that occur more than once, by a distributed sort of suffixes.

A string of LENGTH bytes repeats if two suffixes of the corpus share their first LENGTH bytes. Sorting
every suffix would move each byte hundreds of times, so only anchor suffixes are sorted: every string
of LENGTH bytes contains one anchor, at a place that depends on the string alone (the ANCHOR_BYTES
long substring with the least hash). Equal strings have equal anchors, so a string repeats exactly if
the sorted suffix at its anchor stands beside one with the same bytes after the anchor and before it.

1. The hashes of all anchors are counted, with those of their contexts: all strings an anchor stands for.
   Where an anchor has one context at all its places, everything there repeats. Filters of bounded size
   keep the repeated anchors and those with several contexts; what they let through by chance costs time
   but changes nothing.
2. Each task sorts the suffixes at the anchors with several contexts, once for equal contexts however
   often they occur, and sends them front-coded: the length of the prefix shared with the suffix before,
   and the rest.
3. A loser tree merges the runs of a bucket. It knows the common prefixes from the coding and compares
   only bytes behind them. The merged order puts equal anchors together, where the strings around them
   are compared.
4. The repeated strings go back to every place with the same context, and each text is cut.

An anchor at the edge of a common passage can have a context in every text. Where an anchor has more
places than a bucket holds, each string around it is a context of its own, dealt by its own hash, so equal
strings still meet; those that a count of the hashes finds only once are left out. In step 4, neighbouring strings
that repeat go back as one where the stretch that they make repeats as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom.llm import hashing
from wordloom.llm.scratch import broadcast_if_small, written

LENGTH = 200
ANCHOR_BYTES = 50
WINDOW = LENGTH - ANCHOR_BYTES + 1
PLACE_BITS = 31
#: Bits of a filter for each anchor in it, and the most that a filter has, as a power of two.
BITS_PER_ANCHOR = 16
FILTER_BITS = 28
#: Words of 64 bits in a part of a filter.
PART_WORDS = 1 << 13
#: Most strings in a stretch that goes back as one: all around an anchor, or else a part.
STRETCHES = (1024, 16)
#: Suffixes that a task sorts and sends at a time, and those that a bucket holds on average.
RUN_SUFFIXES = 50_000
BUCKET_SUFFIXES = 20_000


class Known(NamedTuple):
    """A filter of anchors, the sorted hashes of the crowded ones, and filters of the strings around those and
    of the stretches of such strings that occur only once."""

    anchors: np.ndarray
    crowded: np.ndarray
    strings: np.ndarray | None
    lone: np.ndarray | None


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs (doc_id, text)``.

    ``spans`` are the maximal removed runs, as ``(start, end)`` in the text's UTF-8 bytes, and ``kept``
    holds the bytes left. A byte goes if any string of 200 bytes over it starts at a second place
    anywhere, in the same text too; all copies go, judged on the texts as they came. A null text counts
    as an empty one. Rows that repeat a ``doc_id`` and its text are copies like any other.
    """
    cut = _with_spans(docs.select("doc_id", "text"), F.col("doc_id"))
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary")


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated bytes cut out of ``text``; all rows and other columns stay.

    A character of which only a part repeats goes as a whole.
    """
    others = [f for f in docs.schema if f.name != "text"]
    cut = _with_spans(docs, F.struct(*[F.col(f"`{f.name}`") for f in others]))

    def kept_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.text_slices(batches):
            kept = next(_cut(iter([batch]))).column("kept").to_pylist()
            texts = [None if null else k.decode("utf-8", "ignore") for k, null in zip(kept, batch.column("text").is_null().to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = cut.mapInArrow(kept_text, StructType([cut.schema["row"]]).add("text", "string"))
    return rows.select([F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def _with_spans(docs: DataFrame, row: Column) -> DataFrame:
    """``(row, text, spans)`` of every document, with a span for each range of repeated strings."""
    known = docs.select(row.alias("row"), "doc_id", "text", F.xxhash64("text").alias("version"))
    counts = docs.select("text").mapInArrow(_anchor_hashes, "anchor long, context long").groupBy("anchor").agg(
        F.count("*").alias("count"), F.min("context").alias("context"), F.max("context").alias("other")
    )
    repeated = written(counts.where("count > 1"), "anchors")
    mixed = repeated.where("context <> other")
    context = docs.sparkSession.sparkContext
    # Few, as each has many places.
    crowded = np.sort(np.asarray(mixed.where(F.col("count") > BUCKET_SUFFIXES).select("anchor").toArrow().column(0)).view(np.uint64))
    suffixes, strings, lone = mixed.where(F.col("count") <= BUCKET_SUFFIXES).agg(F.sum("count")).first()[0] or 0, None, None
    whole = repeated.where("context = other").select("context")
    if len(crowded):
        around = context.broadcast(crowded)
        counts = docs.select("text").mapInArrow(lambda batches: _string_hashes(batches, around.value), "anchor long").groupBy("anchor").count()
        twice = written(counts.where("count > 1"), "strings")
        suffixes, strings = suffixes + (twice.agg(F.sum("count")).first()[0] or 0), _filter(twice)
        passing = context.broadcast(strings)
        counts = docs.select("text").mapInArrow(lambda batches: _stretch_hashes(batches, around.value, passing.value), "anchor long").groupBy("anchor").count()
        stretches = written(counts, "stretches")
        lone, whole = _filter(stretches.where("count = 1")), whole.union(stretches.where("count > 1").select("anchor"))
    anywhere, compared = (context.broadcast(Known(_filter(anchors), crowded, strings, lone)) for anchors in (repeated, mixed))
    buckets = max(1, suffixes // BUCKET_SUFFIXES)

    runs = docs.select("text").mapInArrow(lambda batches: _sorted_runs(batches, compared.value, buckets), RUN)
    ranges = written(runs.groupBy("bucket").applyInArrow(_repeats, "context long, low int, high int"), "repeats")
    found = written(ranges.union(whole.selectExpr("context", "0 as low", "cast(null as int) as high")), "repeats")
    places = known.select("doc_id", "text", "version").where(f"octet_length(text) >= {LENGTH}").mapInArrow(
        lambda batches: _places(batches, anywhere.value), "context long, doc_id long, version long, at long, last int"
    )
    starts = places.join(broadcast_if_small(found), "context").select(
        F.col("doc_id").alias("id"), F.col("version").alias("of"), F.struct(F.expr("at + low").alias("start"), F.expr(f"at + coalesce(high, last) + {LENGTH}").alias("end")).alias("span")
    )
    spans = starts.groupBy("id", "of").agg(F.collect_set("span").alias("spans"))
    removed = written(spans.mapInArrow(_joined, spans.schema), "spans")
    return known.join(broadcast_if_small(removed, F.size("spans")), F.expr("doc_id <=> id and version = of"), "left").select("row", "text", "spans")


def _filter(anchors: DataFrame) -> np.ndarray:
    """A bit set of the hashes in ``anchors``, by their first bits. Tasks make its parts."""
    bits = min(max((BITS_PER_ANCHOR * anchors.count()).bit_length(), 16), FILTER_BITS)
    slot = f"shiftrightunsigned(anchor, {64 - bits})"
    words = anchors.groupBy(F.expr(f"shiftright({slot}, 6)").alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({slot} & 63 as int))")).alias("bits")
    )

    def packed(part: pa.Table) -> pa.Table:
        at, held = np.asarray(part.column("at")), np.zeros(PART_WORDS, dtype=np.int64)
        held[at % PART_WORDS] = np.asarray(part.column("bits"))
        return pa.table({"part": [int(at[0]) // PART_WORDS], "words": pa.array([held.tobytes()], pa.binary())})

    parts = words.groupBy(F.expr(f"at div {PART_WORDS}")).applyInArrow(packed, "part long, words binary").toArrow()
    found = np.zeros(max(1 << (bits - 6), PART_WORDS), dtype=np.uint64)
    for part, held in zip(parts.column("part").to_pylist(), parts.column("words")):
        found[part * PART_WORDS : (part + 1) * PART_WORDS] = np.frombuffer(held.as_buffer(), np.uint64)
    return found[: 1 << (bits - 6)]


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each anchor: its byte and hash, and the first and last start of the strings it stands for.

    The last value are the hash sums of the bytes.
    """
    sums = hashing.prefix_sums(data)
    n = len(data) - LENGTH + 1
    none = np.zeros(0, dtype=np.int64)
    if n < 1:
        return none, none.view(np.uint64), none, none, sums
    hashes = (sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * hashing.powers("down", len(sums) - ANCHOR_BYTES)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << PLACE_BITS) - 1)
    keys = np.full(-(-len(hashes) // WINDOW) * WINDOW, np.iinfo(np.uint64).max)
    keys[: len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    # The least key of every window, from running minima forwards and backwards in blocks of its size.
    blocks = keys.reshape(-1, WINDOW)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(backward[:n], forward[WINDOW - 1 : WINDOW - 1 + n]) & low).astype(np.int64)
    steps = np.zeros(n + 1, dtype=np.int8)  # strings within one text
    long = np.diff(offsets) >= LENGTH
    steps[offsets[:-1][long]] += 1
    steps[offsets[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(steps[:-1], dtype=np.int8) > 0
    edge = np.ones(n + 1, dtype=bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(edge)
    first, last = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]] - 1
    # Anchors are least hashes, so their first bits are alike until mixed.
    return least[first], hashing.mix(hashes[least[first]]), first, last, sums


def _contexts(at: np.ndarray, first: np.ndarray, last: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """A key for the context of each anchor: the strings it stands for and its place among them."""
    shape = ((at - first) * 1024 + last - first).astype(np.uint64)
    return hashing.mix(hashing.range_hashes(sums, first, last + LENGTH) + shape)


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        at, hashes, first, last, sums = _anchors(*hashing.byte_view(batch.column("text")))
        contexts = _contexts(at, first, last, sums)
        yield pa.RecordBatch.from_pydict({"anchor": hashes.view(np.int64), "context": contexts.view(np.int64)})


def _strings(at: np.ndarray, first: np.ndarray, last: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each string that the anchors stand for: its anchor's byte, its start, and its key as a context."""
    counts = last - first + 1
    start = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
    at = np.repeat(at, counts)
    return at, start, _contexts(at, start, start, sums)


def _string_hashes(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        at, hashes, first, last, sums = _anchors(*hashing.byte_view(batch.column("text")))
        own = np.isin(hashes, crowded)
        yield pa.RecordBatch.from_pydict({"anchor": _strings(at[own], first[own], last[own], sums)[2].view(np.int64)})


def _stretches(at: np.ndarray, start: np.ndarray, sums: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The first and last start of each stretch of neighbouring strings with one anchor, and its key as a context.

    Stretches are cut at multiples of ``width`` from the anchor, so that their inner parts are alike even if
    their ends are not.
    """
    if not len(start):
        return start, start, np.zeros(0, dtype=np.uint64)
    part = (at - start) // width
    edge = np.ones(len(start) + 1, dtype=bool)
    edge[1:-1] = (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1) | (part[1:] != part[:-1])
    edges = np.flatnonzero(edge)
    first, last = start[edges[:-1]], start[edges[1:] - 1]
    return first, last, _contexts(at[edges[:-1]], first, last, sums) + np.uint64(width - 1)


def _joined_strings(at: np.ndarray, start: np.ndarray, sums: np.ndarray, lone: np.ndarray) -> tuple[np.ndarray, ...]:
    """The longest stretches that the filter ``lone`` does not have, and the strings of all others one by one."""
    found = []
    for width in (*STRETCHES, 1):
        first, last, keys = _stretches(at, start, sums, width)
        alone = _passes(keys, lone) if width > 1 else np.zeros(len(keys), dtype=bool)
        found.append((first[~alone], last[~alone], keys[~alone]))
        rest = np.repeat(alone, last - first + 1)
        at, start = at[rest], start[rest]
    return tuple(np.concatenate(values) for values in zip(*found))


def _stretch_hashes(batches: Iterator[pa.RecordBatch], crowded: np.ndarray, strings: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        at, hashes, first, last, sums = _anchors(*hashing.byte_view(batch.column("text")))
        own = np.isin(hashes, crowded)
        places, start, keys = _strings(at[own], first[own], last[own], sums)
        twice = _passes(keys, strings)
        found = [_stretches(places[twice], start[twice], sums, width)[2] for width in STRETCHES]
        yield pa.RecordBatch.from_pydict({"anchor": np.concatenate(found).view(np.int64)})


def _passes(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - (64 * len(known)).bit_length() + 1)
    return (known[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _candidates(batch: pa.RecordBatch, known: Known, joined: bool = False) -> tuple[np.ndarray, ...]:
    """The bytes, offsets, and anchors that the filter knows, with the keys of their contexts. With ``joined``, the
    strings around a crowded anchor stand together where their stretch repeats as a whole."""
    data, offsets = hashing.byte_view(batch.column("text"))
    at, hashes, first, last, sums = _anchors(data, offsets)
    hit = _passes(hashes, known.anchors)
    at, hashes, first, last = at[hit], hashes[hit], first[hit], last[hit]
    contexts = _contexts(at, first, last, sums)
    if known.strings is not None:
        own = np.isin(hashes, known.crowded)
        places, start, keys = _strings(at[own], first[own], last[own], sums)
        twice = _passes(keys, known.strings)
        places, start, keys = places[twice], start[twice], keys[twice]
        end = start
        if joined:
            start, end, keys = _joined_strings(places, start, sums, known.lone)
            places = start
        at, hashes, contexts = np.r_[at[~own], places], np.r_[hashes[~own], keys], np.r_[contexts[~own], keys]
        first, last = np.r_[first[~own], start], np.r_[last[~own], end]
    return data, offsets, at, hashes, first, last, contexts


def _places(batches: Iterator[pa.RecordBatch], known: Known) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        _, offsets, _, _, first, last, contexts = _candidates(batch, known, joined=True)
        row = np.searchsorted(offsets, first, side="right") - 1
        rows = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(contexts.view(np.int64)), batch.column("doc_id").take(rows), batch.column("version").take(rows), pa.array(first - offsets[row]), pa.array((last - first).astype(np.int32))],
            names=["context", "doc_id", "version", "at", "last"],
        )


#: A front-coded run: ``shared`` prefix lengths, the rests, and what stands before each anchor. ``after``
#: and ``before`` tell how far before the anchor the last and the first string start.
RUN = "bucket int, shared binary, rests binary, befores binary, after binary, before binary, contexts binary, often binary"


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of two strings that share at least ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def _sorted_runs(batches: Iterator[pa.RecordBatch], known: Known, buckets: int) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {}

    def send() -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list] = {}
        for context, (bucket, suffix, *rest) in held.items():
            by_bucket.setdefault(bucket, []).append((suffix, context, *rest))
        for bucket, run in by_bucket.items():
            run.sort()
            suffixes = [item[0] for item in run]
            shared = [0, *map(common_prefix, suffixes, suffixes[1:])]
            columns = list(zip(*run))
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([bucket], pa.int32()),
                    "shared": [np.array(shared, dtype=np.uint16).tobytes()],
                    "rests": [b"".join(s[n:] for s, n in zip(suffixes, shared))],
                    "befores": [b"".join(item[2] for item in run)],
                    "after": [np.array(columns[3], dtype=np.uint16).tobytes()],
                    "before": [np.array(columns[4], dtype=np.uint16).tobytes()],
                    "contexts": [np.array(columns[1], dtype=np.uint64).tobytes()],
                    "often": [np.array(columns[5], dtype=np.bool_).tobytes()],
                }
            )
        held.clear()

    for batch in hashing.text_slices(batches):
        data, _, at, hashes, first, last, contexts = _candidates(batch, known)
        text, bucket = data.tobytes(), (hashes % np.uint64(buckets)).astype(np.int64)
        for a, f, e, b, c in zip(at.tolist(), first.tolist(), last.tolist(), bucket.tolist(), contexts.tolist()):
            if c in held:
                held[c][5] = True
            else:
                held[c] = [b, text[a : e + LENGTH], text[f:a], a - e, a - f, False]
        if len(held) >= RUN_SUFFIXES:
            yield from send()
    yield from send()


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of ``(prefix shared with the one before, string)`` with a loser tree.

    Gives ``(prefix shared with the one before, run, string)`` in order. Each waiting string knows its
    common prefix with the last one given. The longer prefix is the smaller string; only strings with
    equal prefixes are compared, from there on.
    """
    n = len(runs)
    heads: list[bytes | None] = [None] * n
    known = [0] * n

    def advance(run: int) -> None:
        known[run], heads[run] = next(runs[run], (0, None))

    def play(a: int, b: int) -> tuple[int, int]:
        one, two = heads[a], heads[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        same = common_prefix(one, two, known[a])
        winner, loser = (a, b) if one[same:] <= two[same:] else (b, a)
        known[loser] = same
        return winner, loser

    for run in range(n):
        advance(run)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield known[best], best, heads[best]
        advance(best)
        node = (best + n) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _decoded(shared: list[int], after: list[int], rests: bytes) -> Iterator[tuple[int, bytes]]:
    last, at = b"", 0
    for prefix, less in zip(shared, after):
        end = at + LENGTH - less - prefix
        last = last[:prefix] + rests[at:end]
        at = end
        yield prefix, last


def _repeats(runs: pa.Table) -> pa.Table:
    """For each context with repeated strings, the ranges of their starts, from its first start on."""
    columns = {c: runs.column(c).to_pylist() for c in runs.column_names if c != "bucket"}
    after, before = ([np.frombuffer(v, np.uint16) for v in columns[c]] for c in ("after", "before"))
    contexts = [np.frombuffer(v, np.uint64) for v in columns["contexts"]]
    often = [np.frombuffer(v, np.bool_) for v in columns["often"]]
    shared = [np.frombuffer(v, np.uint16).tolist() for v in columns["shared"]]
    begins = np.cumsum([0, *map(len, contexts)])
    lefts = [np.r_[0, np.cumsum(b, dtype=np.int64)].tolist() for b in before]

    merged = merge_runs([_decoded(s, a.tolist(), rest) for s, a, rest in zip(shared, after, columns["rests"])])
    used = [0] * len(contexts)
    order, prefixes, texts = [], [], []
    for prefix, run, suffix in merged:
        i = used[run]
        used[run] = i + 1
        order.append(begins[run] + i)
        prefixes.append(prefix)
        texts.append(columns["befores"][run][lefts[run][i] : lefts[run][i + 1]] + suffix)
    order = np.array(order, dtype=np.int64)
    after, before, contexts, often = (np.concatenate(v)[order] for v in (after, before, contexts, often))

    anchor = np.cumsum(np.array(prefixes) < ANCHOR_BYTES)
    unique, first, copies = np.unique(contexts, return_index=True, return_counts=True)
    everywhere = (copies > 1) | (np.bincount(np.searchsorted(unique, contexts), often) > 0)
    near, far, anchor = after[first].astype(np.int64), before[first].astype(np.int64), anchor[first]
    distance = np.arange(WINDOW)
    valid = (distance >= near[:, None]) & (distance <= far[:, None])
    repeated = valid & everywhere[:, None]

    # Contexts that share their anchor with another one are compared string by string.
    mixed = np.flatnonzero(np.bincount(anchor)[anchor] > 1)
    parts = [texts[i] for i in first[mixed]]
    ends = np.cumsum([0, *map(len, parts)])
    sums = hashing.prefix_sums(np.frombuffer(b"".join(parts), dtype=np.uint8))
    for d in range(WINDOW) if len(mixed) else ():
        own = np.flatnonzero(valid[mixed, d])
        start = ends[own] + far[mixed[own]] - d
        keys = hashing.range_hashes(sums, start, start + LENGTH)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.r_[False, same] | np.r_[same, False] if len(own) else same
        repeated[mixed[own[order[twice]]], d] = True

    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, low = np.nonzero(edges == 1)
    high = np.nonzero(edges == -1)[1] - 1
    return pa.table(
        {"context": unique[row].view(np.int64), "low": (far[row] - high).astype(np.int32), "high": (far[row] - low).astype(np.int32)}
    )


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text that overlap or touch."""
    for batch in batches:
        rows = []
        for spans in batch.column("spans").to_pylist():
            joined: list[dict[str, int]] = []
            for span in sorted(spans, key=lambda span: span["start"]):
                if joined and span["start"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                else:
                    joined.append(span)
            rows.append(joined)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("of"), pa.array(rows, SPANS)], names=["id", "of", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in hashing.text_slices(batches):
        data, offsets = hashing.byte_view(batch.column("text"))
        spans, kept = [row or [] for row in batch.column("spans").to_pylist()], []
        for row, own in enumerate(spans):
            text = data[offsets[row] : offsets[row + 1]]
            edges = [0, *(edge for span in own for edge in (span["start"], span["end"])), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(np.diff(offsets)), pa.array(spans, SPANS), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )
