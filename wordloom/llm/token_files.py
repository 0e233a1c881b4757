"""Token ids in Arrow files of equal-length sequences.

A file is in the Arrow file format. Each record batch has two fixed-size-list columns: ``ids``, the
tokens of one sequence, and ``mask``, true where a position holds a token. The lists of a batch lie
behind each other in memory, so a reader that maps the file gets any sequence, or all tokens of a
batch as one array, without copying. Documents stand one after another, each with an end token, and
run over sequence ends; only a file's last sequence is padded. A manifest table names, for each
document, its file and the place of its first token.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm import hashing
from wordloom.llm.piece_memo import PieceMemo
from wordloom.session import fresh_folder

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
TEXTS_AT_ONCE = 1 << 21

#: Last bytes of the characters beyond ASCII that Unicode calls white space, all of them in UTF-8 with a first
#: byte C2 (of two) or E1 to E3 (of three).
OTHER_SPACES = np.zeros(256, dtype=bool)
OTHER_SPACES[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True

MANIFEST = "doc_id long, part int, file string, place long, n_tokens long"


def write_token_files(
    docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files below ``folder`` and return their manifest.

    Files are in ascending order of ``doc_id``, as are the documents of each (null first; rows that
    repeat a ``doc_id`` in no fixed order). A null text is an empty one and has only the end token.
    ``folder`` must be shared by the cluster and reachable by Arrow's file systems (a local path, HDFS
    or an object store). A task writes under a name of its own and the manifest names only files of
    tasks that succeeded, so a task that runs again leaves no half-written file in the table.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = TextEncoder.of(shared.value)
        part, place = TaskContext.get().partitionId(), 0
        name = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        writer = None
        for batch in hashing.text_slices(batches, limit=TEXTS_AT_ONCE):
            if writer is None:
                writer = SequenceWriter(name, sequence_tokens, encoder.dtype)
            tokens, counts = encoder.encode(batch.column("text"))
            writer.write(np.insert(tokens, np.cumsum(counts), end_id))
            counts += 1
            places = place + np.cumsum(counts) - counts
            place += int(counts.sum())
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(places), pa.array(counts)],
                names=["doc_id", "part", "file", "place", "n_tokens"],
            )
        if writer:
            writer.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = fresh_folder(docs.sparkSession, "token_manifest")
    ordered.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.schema(MANIFEST).parquet(manifest)


class TextEncoder:
    """Encodes texts as token ids, each distinct word once.

    A byte-level tokenizer that splits texts by its own pattern never joins a character to the white space
    behind it, so a text is the sum of its pieces: words with the white space before them. Pieces are told
    apart by 64-bit hashes. Those met before are looked up; the tokenizer encodes the others. A tokenizer of
    another kind encodes whole texts.
    """

    _held: dict[str, TextEncoder] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # Ids from outside the vocabulary, such as an end token, must fit as well.
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = not parts.get("normalizer") and split.get("type") == "ByteLevel"
        self.by_piece = self.by_piece and split.get("use_regex", True) and not split["add_prefix_space"]
        self.added = [token["content"].encode() for token in parts.get("added_tokens", [])]
        self.pieces = PieceMemo(self.dtype)

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """The encoder that this Python worker keeps for a tokenizer."""
        if definition not in cls._held:
            cls._held[definition] = cls(definition)
        return cls._held[definition]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts behind each other, and how many each has. A null text has none."""
        data, offsets = hashing.byte_view(texts)
        raw = data.tobytes()
        if not self.by_piece or any(token in raw for token in self.added):
            found = self._encode([text or "" for text in texts.to_pylist()])
            counts = np.array([len(ids) for ids in found], dtype=np.int64) // self.dtype.itemsize
            return np.frombuffer(b"".join(found), dtype=self.dtype), counts
        starts = self._piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]

        def encode(places: np.ndarray) -> list[bytes]:
            return self._encode([raw[start:end].decode() for start, end in zip(starts[places].tolist(), ends[places].tolist())])

        tokens, before = self.pieces.encode(hashing.range_hashes(hashing.prefix_sums(data), starts, ends), encode)
        return tokens, np.diff(before[np.searchsorted(starts, offsets)])

    def _piece_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The first byte of each text and of each run of ASCII white space that no other white space precedes."""
        space = hashing.SPACES[data]
        last = np.zeros(len(data) + 3, dtype=np.uint8)
        last[3:] = data
        other = OTHER_SPACES[last[2:-1]] & ((last[1:-2] == 0xC2) | ((last[:-3] >= 0xE1) & (last[:-3] <= 0xE3)))
        begins = space & ~other
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        return np.flatnonzero(begins)


class SequenceWriter:
    """Cuts a stream of tokens into sequences and writes them batch by batch."""

    def __init__(self, uri: str, length: int, dtype: np.dtype):
        self.length, self.dtype, self.rest = length, dtype, np.zeros(0, dtype=dtype)
        self.schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        system, path = open_location(uri)
        system.create_dir(posixpath.dirname(path), recursive=True)
        self.stream = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.stream, self.schema)

    def write(self, tokens: np.ndarray) -> None:
        tokens = np.concatenate([self.rest, tokens])
        step = self.length * BATCH_SEQUENCES
        whole = len(tokens) // step * step
        for start in range(0, whole, step):
            self._batch(tokens[start : start + step], step)
        self.rest = tokens[whole:]

    def _batch(self, tokens: np.ndarray, size: int) -> None:
        ids, mask = np.zeros(size, dtype=self.dtype), np.zeros(size, dtype=bool)
        ids[: len(tokens)], mask[: len(tokens)] = tokens, True
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._batch(self.rest, -(-len(self.rest) // self.length) * self.length)
        self.file.close()
        self.stream.close()


class SequenceReader:
    """Random access to the tokens of one file, by their place in it."""

    def __init__(self, uri: str):
        system, path = open_location(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def tokens(self, place: int, count: int) -> np.ndarray:
        """``count`` tokens from ``place`` on; a view of the mapped file if one batch holds them."""
        step, pieces = self.length * BATCH_SEQUENCES, []
        while count:
            number, start = divmod(place, step)
            if number != self.held[0]:
                self.held = number, self.file.get_batch(number).column("ids").flatten().to_numpy()
            piece = self.held[1][start : start + count]
            pieces.append(piece)
            place, count = place + len(piece), count - len(piece)
        return pieces[0] if len(pieces) == 1 else np.concatenate(pieces or [self.held[1][:0]])


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def read_token_digests(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files of a manifest.

    ``start`` is the number of tokens of all documents before it; ``ids_crc32`` is the unsigned CRC-32
    of its tokens as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        name, reader = None, None
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens")))
            sums = []
            for file, place, count in rows:
                if file != name:
                    name, reader = file, SequenceReader(file)
                sums.append(crc32(reader.tokens(place, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("doc_id", "part", "place", "n_tokens")], pa.array(sums, pa.int64())],
                names=["doc_id", "part", "place", "n_tokens", "ids_crc32"],
            )

    digests = manifest.mapInArrow(read, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    # One row per file, so the running total is over a small table.
    sizes = manifest.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("size").over(files), F.lit(0)).alias("before"))
    return digests.join(before, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
