"""Token-id files in patched frame-of-reference blocks.

Documents are written in ascending doc_id order. A file row is a segment: the
documents it holds, its blocks of 128 ids as bytes, and the byte at which each
block starts, so that any part can be read alone. A block stores its smallest
id, and the differences from it at the width that fits most of them; the few
larger ones are exceptions, listed with their positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table, stored
from macroseries.llm.tokens import default_tokenizer, encoder
from macroseries.llm.words import ragged_ranges, slices
from macroseries.session import new_run_dir

BLOCK = 128
#: Share of a block's differences that fit the packed width.
FITTING = 0.9
#: Bytes before the packed differences: smallest id (4), width (1), number of exceptions (1).
HEADER = 6
#: Bytes of an exception: its position (1) and its difference (4).
EXCEPTION = 5
#: Id appended to each document.
END_ID = 2

SEGMENT = ("shard int, segment int, n_ids long, doc_ids array<bigint>, doc_lengths array<bigint>, "
           "block_starts array<bigint>, blocks binary")


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids (below 2**32) as packed blocks, and the byte at which each block starts.

    The last block is filled up with copies of its last id.
    """
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    rows = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    lowest = rows.min(axis=1)
    rest = rows - lowest[:, None]
    limit = np.partition(rest, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    widths = np.frexp(limit.astype(np.float64))[1].astype(np.int64)
    large = rest.astype(np.uint64) >> widths[:, None].astype(np.uint64) != 0
    exceptions = large.sum(axis=1)
    sizes = HEADER + widths * (BLOCK // 8) + exceptions * EXCEPTION
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    out[starts[:, None] + np.arange(4)] = lowest.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = widths, exceptions
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        bits = np.stack([rest[own] >> np.uint32(i) & np.uint32(1) for i in range(width)], axis=1) if width else np.zeros((len(own), 0, BLOCK))
        packed = np.packbits(bits.astype(np.uint8), axis=2).reshape(len(own), -1)
        out[starts[own][:, None] + HEADER + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(large)
    places = ragged_ranges(starts + HEADER + widths * (BLOCK // 8), exceptions * EXCEPTION).reshape(-1, EXCEPTION)
    out[places[:, 0]] = position
    out[places[:, 1:]] = rest[block, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), starts


def decode_blocks(data: bytes, starts: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks that start at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    raw = np.frombuffer(data, np.uint8)
    lowest = raw[starts[:, None] + np.arange(4)].copy().view("<u4").ravel()
    widths, exceptions = raw[starts + 4].astype(np.int64), raw[starts + 5].astype(np.int64)
    rest = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        packed = raw[starts[own][:, None] + HEADER + np.arange(width * (BLOCK // 8))].reshape(len(own), width, -1)
        values = np.zeros((len(own), BLOCK), np.uint32)
        for i in range(width):
            values |= np.unpackbits(packed[:, i], axis=1).astype(np.uint32) << np.uint32(i)
        rest[own] = values
    places = ragged_ranges(starts + HEADER + widths * (BLOCK // 8), exceptions * EXCEPTION).reshape(-1, EXCEPTION)
    rest[np.repeat(np.arange(len(starts)), exceptions), raw[places[:, 0]]] = raw[places[:, 1:]].copy().view("<u4").ravel()
    return (rest + lowest[:, None]).ravel()[:count]


def _int_lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, pa.int64()))


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode the texts of ``documents`` (doc_id, text) and write them to a new folder.

    A null text is empty and gives the end id alone. Documents with a null doc_id
    come first; equal doc_ids are ordered by text. Other columns are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, lengths = encoder(tokenizer).encode(part)
                with_ends = np.insert(ids, np.cumsum(lengths), end_id)
                blocks, starts = encode_blocks(with_ends)
                doc_ids = batch.column("doc_id").slice(part.first, len(part))
                yield pa.record_batch([
                    pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(with_ends)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), doc_ids.cast(pa.int64())),
                    _int_lists(lengths + 1, [len(part)]), _int_lists(starts, [len(starts)]), pa.array([blocks], pa.binary())],
                    ["shard", "segment", "n_ids", "doc_ids", "doc_lengths", "block_starts", "blocks"])
                segment += 1

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_batches(ordered, encode, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    before = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(segments.select("shard", "segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("segment_start")),
                     "token-file-offsets")  # of known size, so that Spark need not shuffle the ids to join them

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("doc_lengths")[i].values.to_numpy(zero_copy_only=False)
                starts = batch.column("block_starts")[i].values.to_numpy(zero_copy_only=False)
                ids = decode_blocks(batch.column("blocks")[i].as_py(), starts, int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.record_batch([
                    pa.array(np.repeat(batch.column("shard")[i].as_py(), len(lengths)), pa.int32()),
                    pa.array(np.repeat(batch.column("segment")[i].as_py(), len(lengths)), pa.int32()),
                    batch.column("doc_ids")[i].values, pa.array(ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(
                        np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(ids)]).cast(pa.binary())],
                    ["shard", "segment", "doc_id", "start", "n_tokens", "ids"])

    documents = map_batches(segments, decode, "shard int, segment int, doc_id long, start long, n_tokens long, ids binary")
    return documents.join(offsets, ["shard", "segment"]).select(
        "doc_id", (F.col("segment_start") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
