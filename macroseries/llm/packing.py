"""Packing documents into training sequences along a space-filling curve.

Each document's hashed word counts are projected to a few dimensions; its place
on the Hilbert curve through that space orders the corpus, so documents with
similar words stand in the same or neighbouring sequences. Along the curve,
documents are cut wherever a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table
from macroseries.llm.tokens import default_tokenizer, encoder
from macroseries.llm.words import LOWER, Slice, find_words, slices, span_hashes

SEQUENCE_TOKENS = 1024
#: Id appended to each document.
END_ID = 0
#: Counts in a hashed document vector, dimensions of the curve, bits of a coordinate.
HASHED, DIMENSIONS, BITS = 256, 4, 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points (n, dimensions) with coordinates below 2**bits.

    Works from the highest bit to the lowest: where a coordinate's bit is set, the
    lower bits of the first coordinate are inverted, otherwise exchanged with it;
    a Gray code over all coordinates then gives the key, most significant bits first.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            is_set = x[axis] >> bit & 1 == 1
            swapped = np.where(is_set, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(is_set, lower, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | x[axis] >> bit & 1
    return keys


def curve_keys(part: Slice) -> np.ndarray:
    """Each document's place on the curve; documents with the same words share it."""
    words = find_words(part)
    data = LOWER[part.data]
    slots = (span_hashes(data, words.starts, words.ends) % np.uint64(HASHED)).astype(np.int64)
    rows = np.repeat(np.arange(len(part)), np.diff(words.bounds))
    counts = np.log1p(np.bincount(rows * HASHED + slots, minlength=len(part) * HASHED).reshape(-1, HASHED))
    counts -= counts.mean(axis=1, keepdims=True)
    counts /= np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    directions = np.random.default_rng(7).standard_normal((HASHED, DIMENSIONS))
    spread = 1 / (1 + np.exp(-1.7 * counts @ directions))
    return hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [curve_keys(part) for part in slices(batch.column("text"))] or [np.zeros(0, np.int64)]
        yield pa.record_batch([batch.column("doc_id"), batch.column("text"), pa.array(np.concatenate(keys), pa.int64())],
                              ["doc_id", "text", "place"])


class SequenceCutter:
    """Cuts a stream of documents into sequences; keeps an unfinished sequence until more ids come."""

    def __init__(self, first_sequence: int, size: int):
        self.sequence, self.size = first_sequence, size
        self.rows = np.zeros((0, 4), np.int64)  # doc number, start in the document, length, document's tokens
        self.ids = np.zeros(0, np.uint32)
        self.doc_ids = pa.array([], pa.int64())

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """All pieces of the sequences that are now full."""
        new = np.stack([np.arange(len(lengths)) + len(self.doc_ids), np.zeros_like(lengths), lengths, lengths], axis=1)
        self.rows, self.ids = np.concatenate([self.rows, new]), np.concatenate([self.ids, ids])
        self.doc_ids = pa.concat_arrays([self.doc_ids, doc_ids.cast(pa.int64())])
        return self._cut(np.arange(self.size, len(self.ids) + 1, self.size))

    def finish(self) -> pa.RecordBatch:
        """The last ids, as sequences whose lengths are powers of two, which need no padding."""
        left = len(self.ids)
        return self._cut(np.cumsum([1 << i for i in reversed(range(left.bit_length())) if left >> i & 1], dtype=np.int64))

    def _cut(self, borders: np.ndarray) -> pa.RecordBatch:
        """Emit the pieces up to the last border, and keep the rest."""
        end = int(borders[-1]) if len(borders) else 0
        ends = np.cumsum(self.rows[:, 2])
        starts = ends - self.rows[:, 2]
        cuts = np.unique(np.concatenate([starts, borders]))
        cuts = cuts[cuts <= end]
        row = np.searchsorted(starts, cuts[:-1], "right") - 1
        begins, lengths = cuts[:-1], np.diff(cuts)
        sequence = np.searchsorted(borders, begins, "right")
        opening = np.concatenate([[0], borders])[sequence]
        number, before, _, total = self.rows[row].T
        out = pa.record_batch([
            self.doc_ids.take(pa.array(number)), pa.array(before + begins - starts[row]), pa.array(lengths), pa.array(total),
            pa.array(self.sequence + sequence), pa.array(begins - opening),
            pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((cuts * 4).astype(np.int32)),
                                                              pa.py_buffer(self.ids[:end].astype("<u4"))]) if len(lengths) else pa.array([], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.sequence += len(borders)
        self.ids = self.ids[end:]
        kept = np.flatnonzero(ends > end)
        rows = self.rows[kept].copy()
        gone = np.maximum(end - starts[kept], 0)
        rows[:, 1] += gone
        rows[:, 2] -= gone
        self.doc_ids = self.doc_ids.take(pa.array(rows[:, 0]))
        rows[:, 0] = np.arange(len(rows))
        self.rows = rows
        return out


def pack_documents(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``size`` tokens.

    One row per piece of a document: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset (place in the sequence) and ids, as
    little-endian unsigned 32-bit integers. Sequences are full, but for the last ones of a task,
    whose lengths are powers of two. A null text is empty and gives the end id
    alone; null and repeated doc_ids are packed like others; other columns are
    ignored. Copies of a text share a place on the curve and are dealt by doc_id.
    """
    tokenizer = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = SequenceCutter(TaskContext.get().partitionId() << 40, size)
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, lengths = encoder(tokenizer).encode(part)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                yield cutter.add(batch.column("doc_id").slice(part.first, len(part)), lengths + 1, ids)
        yield cutter.finish()

    placed = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), _with_keys, "doc_id long, text string, place long")
    along = placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return map_batches(along, pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands when all documents are packed."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
