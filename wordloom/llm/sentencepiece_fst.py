"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is compiled from a model file in three parts: the normaliser (a leading space, white
space escaped as ``▁``), the pieces, and byte fallback for characters that are no piece. Composed with
a text it is a graph over the text's character positions, with an arc for each piece that fits; the
encoding is the path of least total weight in the tropical semiring (weights add along a path, the
least one wins).

- In a unigram model an arc weighs minus the piece's score.
- In a BPE model a state also knows the piece that led to it, and two pieces may follow each other only
  if merging their characters by rank gives exactly these two. Every position is then reached by one
  path, which is the model's own segmentation.

No piece joins the characters before a space to it, so a text is composed word by word, and each worker
keeps the ids of words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.llm import hashing
from wordloom.llm.piece_memo import PieceMemo

SPACE = "▁"
WHOLE = "(?s).+"
NORMAL, UNKNOWN, BYTE = 1, 2, 6
UNIGRAM, BPE = 1, 2


class PieceTransducer:
    """The compiled model. ``encode`` takes a column of texts, ``decode`` the ids of one text."""

    #: Words, and pairs of pieces, that a worker keeps for later texts and tasks; about 200 bytes each.
    MOST_WORDS = 300_000
    _held: dict[bytes, PieceTransducer] = {}

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules = spec.normalizer_spec
        self.bpe = spec.trainer_spec.model_type == BPE
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep the text's characters and white space are supported")
        if not self.bpe and spec.trainer_spec.model_type != UNIGRAM:
            raise ValueError("only BPE and unigram models are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        kinds = [p.type for p in spec.pieces]
        self.score = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.unknown = kinds.index(UNKNOWN)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.fallback_weight = 10 - min(self.score.values(), default=0)
        self.beginnings = {piece[:n] for piece in self.ids for n in range(1, len(piece))}
        self.texts = [b"" if k not in (NORMAL, BYTE) else p.piece.replace(SPACE, " ").encode() for p, k in zip(spec.pieces, kinds)]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.word = self._word_pattern()
        self.paths: dict[str, bytes] = {}
        self.parts = PieceMemo(np.dtype("<i4"))
        self.follow: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list[tuple[str, float]], list[tuple[str, float]]]] = {}

    @classmethod
    def of(cls, model: bytes) -> PieceTransducer:
        """The transducer that this Python worker keeps for a model."""
        if model not in cls._held:
            cls._held[model] = cls(model)
        return cls._held[model]

    def _word_pattern(self) -> re.Pattern:
        """Parts of a text between which no piece stands: runs of letters, runs of other characters, each
        with the spaces before it, and single characters that join no other in any piece."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            return re.compile(WHOLE)
        neighbours = {pair for piece in self.ids for pair in zip(piece, piece[1:]) if pair[0] != SPACE}
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        letters = {chr(c) for c in range(0x250) if chr(c).isalpha()}
        while mixed := {c for pair in neighbours if len(letters & {*pair}) == 1 and pair[0] != pair[1] for c in pair} & letters:
            letters -= mixed
        alone = re.escape("".join(chr(c) for c in range(128) if chr(c) not in joined))
        run = re.escape("".join(sorted(letters))) or alone
        return re.compile(f"{SPACE}*(?:[{run}]+|[^{SPACE}{run}{alone}]+)|{SPACE}+|[{alone}]")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, and where each text's begin (with the end as last).

        Texts are cut before their spaces. Parts met before are looked up, the others composed.
        """
        data, offsets = hashing.byte_view(texts)
        raw, begins = data.tobytes(), np.zeros(len(data) + 1, dtype=bool)
        if self.word.pattern != WHOLE:
            begins[:-1] = data == 32
            begins[1:-1] &= data[:-1] != 32
            # The mark that stands for a space may be in a text as well.
            marks = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
            begins[3:][marks] = False
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[firsts] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first = hashing.range_hashes(hashing.prefix_sums(data), starts, ends), np.isin(starts, firsts)
        hashes[first] = hashing.mix(hashes[first] + np.uint64(1))

        def compose(places: np.ndarray) -> list[bytes]:
            rows = zip(starts[places].tolist(), ends[places].tolist(), first[places].tolist())
            return [self._compose((self.prefix if begin else "") + raw[start:end].decode()) for start, end, begin in rows]

        ids, before = self.parts.encode(hashes, compose)
        return ids, before[np.searchsorted(starts, offsets)]

    def _compose(self, text: str) -> bytes:
        words = self.word.findall(text.replace(" ", SPACE))
        if len(self.paths) > self.MOST_WORDS:
            self.paths.clear()
        for word in words:
            if word not in self.paths:
                self.paths[word] = self._only_path(word) if self.bpe else self._path(word)
        return b"".join(map(self.paths.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def _path(self, word: str) -> bytes:
        """The ids on the path of least weight from the start of a word to its end."""
        # For each position: the weight to it, where its last piece begins, and that piece.
        best: list[tuple[float, int, str] | None] = [(0.0, 0, ""), *[None] * len(word)]
        for start in range(len(word)):
            for end, piece in self._arcs(word, start):
                total = best[start][0] + (-self.score[piece] if piece in self.ids else self.fallback_weight)
                if best[end] is None or total < best[end][0]:
                    best[end] = total, start, piece
        return self._walked([came and came[1:] for came in best])

    def _only_path(self, word: str) -> bytes:
        """The same in a BPE model, where a single path leads to each position. The search therefore follows
        the longest pieces first and ends where the word does."""
        came: list[tuple[int, str] | None] = [(0, ""), *[None] * len(word)]
        follow, reached = self.follow, [0]
        while came[-1] is None:
            start = reached.pop()
            before = came[start][1]
            for end, piece in self._arcs(word, start):
                if came[end] is None:
                    if start and piece in self.ids:
                        apart = follow.get((before, piece))
                        if not (self._may_follow(before, piece) if apart is None else apart):
                            continue
                    came[end] = start, piece
                    reached.append(end)
        return self._walked(came)

    def _arcs(self, word: str, start: int) -> Iterator[tuple[int, str]]:
        """The pieces that fit at a position, and its character if that is none, with where they end."""
        ids, beginnings = self.ids, self.beginnings
        for end in range(start + 1, len(word) + 1):
            piece = word[start:end]
            if piece in ids or end == start + 1:
                yield end, piece
            if piece not in beginnings:
                return

    def _walked(self, came: list[tuple[int, str] | None]) -> bytes:
        pieces, at = [], len(came) - 1
        while at:
            at, piece = came[at]
            pieces.append(piece)
        return np.array([i for piece in reversed(pieces) for i in self._ids_of(piece)], dtype="<i4").tobytes()

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both by rank stops at these two pieces."""
        if len(self.follow) > self.MOST_WORDS:
            self.follow.clear()
        self.follow[left, right] = apart = self._stay_apart(left, right)
        return apart

    def _stay_apart(self, left: str, right: str) -> bool:
        """Follow the two symbols beside the border while they grow: do they ever merge before they grow on?

        The time of a merge is the worst rank needed up to it. Where two merges have the same time, the
        characters are merged in full instead.
        """
        ours, theirs = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            next_time = min(ours[i + 1][1], theirs[j + 1][1])
            across = self.score.get(ours[i][0] + theirs[j][0])
            if across is not None:
                time = max(-across, ours[i][1], theirs[j][1])
                if time < next_time:
                    return False
                if time == next_time:
                    return self._merged(left + right) == [left, right]
            if next_time == np.inf:
                return True
            if ours[i + 1][1] <= theirs[j + 1][1]:
                i += 1
            else:
                j += 1

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The first and the last symbol of a piece as its characters merge, each with its time."""
        if piece not in self.edges:
            first, last = [(piece[0], -np.inf)], [(piece[-1], -np.inf)]
            for symbols, time in self._merges(piece):
                if symbols[0] != first[-1][0]:
                    first.append((symbols[0], time))
                if symbols[-1] != last[-1][0]:
                    last.append((symbols[-1], time))
            self.edges[piece] = [*first, ("", np.inf)], [*last, ("", np.inf)]
        return self.edges[piece]

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        for symbols, _ in self._merges(text):
            pass
        return symbols

    def _merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """The symbols after each merge of the neighbours whose piece has the best rank, first from the left."""
        symbols, time = list(text), -np.inf
        while len(symbols) > 1:
            score, at = max((self.score.get(symbols[i] + symbols[i + 1], -np.inf), -i) for i in range(len(symbols) - 1))
            if score == -np.inf:
                return
            time = max(time, -score)
            symbols[-at : 2 - at] = [symbols[-at] + symbols[1 - at]]
            yield symbols, time


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_pieces, ids, round_trip)`` for every row of ``docs (doc_id, text)``.

    ``model`` holds the bytes of a SentencePiece model file. ``round_trip`` tells whether decoding the
    ids gives the text again, which fails only where the text itself contains ``▁``. A null or empty
    text has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTransducer.of(shared.value)
        for batch in hashing.text_slices(batches):
            ids, ends = pieces.encode(batch.column("text"))
            texts = zip(batch.column("text").to_pylist(), ends[:-1].tolist(), ends[1:].tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                    pa.array([pieces.decode(ids[start:end].tolist()) == (text or "") for text, start, end in texts]),
                ],
                names=["doc_id", "n_pieces", "ids", "round_trip"],
            )

    schema = "doc_id long, n_pieces long, ids array<int>, round_trip boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, text)`` for every row of ``encoded (doc_id, ids)``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceTransducer.of(shared.value)
        for batch in batches:
            texts = [pieces.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
