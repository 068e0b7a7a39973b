"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes a space as a marker and puts one before the text. If no
piece of the model holds a marker after another character, no piece spans two
marked words (markers and what follows up to the next marker). Each distinct
marked word is then segmented once, and its ids are joined back to every position
where it stands.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table
from macroseries.llm.words import Slice, slices, span_hashes

#: Name of the SentencePiece model in the tokenizer folder.
PIECE_BPE = "piece_bpe_32k.model"
MARKER = "▁"
SPACE = 0x20
#: Marked words a worker remembers, and the longest that it does; beyond the first, it starts afresh.
REMEMBERED, LONGEST = 200_000, 64
#: Documents decoded at once.
DECODED = 500

ENCODED_COLUMNS = "doc_id long, n_tokens long, ids binary"


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_BPE)


def marked_words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the marked words without their first marker, and the words' bounds by document.

    A document's first word has the marker that stands before the text. The last
    may be a lone marker, whose span is empty.
    """
    marker = part.data == SPACE
    cut = marker.copy()
    cut[1:] &= ~marker[:-1]
    filled = part.offsets[:-1][np.diff(part.offsets) > 0]
    cut[filled] = True
    first = np.zeros(len(cut), bool)
    first[filled] = True
    cuts = np.flatnonzero(cut)
    return cuts + ~first[cuts], np.append(cuts[1:], len(part.data)), np.searchsorted(cuts, part.offsets)


class PieceTable:
    """The ids of the distinct marked words that a Python worker has met."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        probe = "ﬁ  ｆ\t é "
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces) or self.model.decode(self.model.encode(probe)) != probe:
            raise ValueError(f"{path}: its pieces cross white space, or it alters texts; marked words cannot be segmented alone")
        self._forget()

    def _forget(self) -> None:
        self.ids = {b"": self._packed([self.model.piece_to_id(MARKER)])}

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def segment(self, word: bytes) -> bytes:
        """The ids of a marked word, given without its first marker, as little-endian unsigned 32-bit integers."""
        ids = self.ids.get(word)
        if ids is None:
            ids = self._packed(self.model.encode(word.decode()))
            if len(word) <= LONGEST:
                self.ids[word] = ids
        return ids

    def encode(self, part: Slice) -> pa.BinaryArray:
        """The ids of each document of the slice, packed; they begin and end with the model's ids for that."""
        starts, ends, bounds = marked_words(part)
        raw = part.data.tobytes()
        _, distinct, place = np.unique(span_hashes(part.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.ids) > REMEMBERED:
            self._forget()
        table = [self.segment(raw[a:b]) for a, b in zip(starts[distinct].tolist(), ends[distinct].tolist())]
        table += [self._packed([self.model.bos_id()]), self._packed([self.model.eos_id()])]
        begin, end = len(table) - 2, len(table) - 1
        words = np.insert(place, np.column_stack([bounds[:-1], bounds[1:]]).ravel(), np.tile([begin, end], len(part)))
        _, offsets, ids = pa.array(table, pa.binary()).take(pa.array(words)).buffers()
        offsets = np.frombuffer(offsets, np.int32)[bounds + 2 * np.arange(len(bounds))]
        return pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), ids])


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """The table of this Python worker; it outlives a task."""
    return PieceTable(path)


def _encoded(model: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(pc.replace_substring(batch.column("text"), MARKER, " ")):  # the library takes both as markers
            ids = piece_table(model).encode(part)
            n_tokens = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
            yield pa.record_batch([batch.column("doc_id").slice(part.first, len(part)).cast(pa.int64()), n_tokens, ids], ["doc_id", "n_tokens", "ids"])


def _decoded(model: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    library = piece_table(model).model
    for batch in (whole.slice(at, DECODED) for whole in batches for at in range(0, whole.num_rows, DECODED)):
        texts = [library.decode(np.frombuffer(ids.as_buffer(), "<u4").tolist()) for ids in batch.column("ids")]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def encode_pieces(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Encode the texts of ``documents`` (doc_id, text); one row each, other columns are ignored.

    Returns doc_id, n_tokens and ids as little-endian unsigned 32-bit integers,
    begin and end ids included. A null text counts as empty and has those two
    alone. Rows with the same doc_id stay apart; an empty table gives an empty one.
    """
    return map_batches(documents.select("doc_id", "text"), partial(_encoded, model or default_model()), ENCODED_COLUMNS)


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The rows of ``encode_pieces`` with ``text``, as the library decodes the ids."""
    return map_batches(encoded, partial(_decoded, model or default_model()), ENCODED_COLUMNS + ", text string")


def encode_and_decode(documents: DataFrame, model: str | None = None) -> DataFrame:
    """``decode_pieces(encode_pieces(documents))`` in one pass, so that ids need not leave the Python worker in between."""
    model = model or default_model()
    return map_batches(documents.select("doc_id", "text"), lambda batches: _decoded(model, _encoded(model, batches)), ENCODED_COLUMNS + ", text string")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, decode their ids, and describe both."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
