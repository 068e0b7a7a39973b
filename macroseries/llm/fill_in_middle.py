"""Fill-in-the-middle: documents whose middle is moved behind the rest.

A document is cut at two places into prefix, middle and suffix. A sentinel is
inserted before each of them, and segments are exchanged by rotations, each done
in place by three reversals. As a rotation can be turned back, the exact text can
be rebuilt from the output and its form:

- ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
- ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
- ``plain``: the text as it is

Cuts lie between units, which are runs of ASCII letters and single other
characters. Cuts and form follow from a hash of doc_id, so every run agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table
from macroseries.llm.tokens import LETTER
from macroseries.llm.words import Slice, slices

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: Percent of documents that are transformed, and percent of those that start with the suffix.
TRANSFORMED, SUFFIX_FIRST = 90, 20

TRANSFORMED_COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def exchange(text: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``text[start:middle]`` and ``text[middle:end]`` in place, by three reversals."""
    for low, high in ((start, middle), (middle, end), (start, end)):
        text[low:high] = text[low:high][::-1]


def rotate_in(text: bytearray, first: int, second: int, form: str) -> None:
    """Turn a text into its ``form``, cut before the bytes ``first`` and ``second``."""
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        text[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(text, middle if form == "psm" else 0, suffix, len(text))


def rotate_back(text: bytearray, form: str) -> None:
    """Undo ``rotate_in``. Each sentinel occurs once, since texts that hold one stay plain."""
    if form == "psm":
        exchange(text, text.index(SUFFIX), text.index(MIDDLE), len(text))
    else:
        exchange(text, 0, text.index(PREFIX), len(text))
    for at in sorted((text.index(s) for s in (PREFIX, MIDDLE, SUFFIX)), reverse=True):
        del text[at:at + len(PREFIX)]


def find_units(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The bytes at which the units of a slice start; ``bounds[i]:bounds[i + 1]`` are those of document i."""
    letter = LETTER[part.data]
    starts = part.data & 0xC0 != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[part.offsets[:-1][np.diff(part.offsets) > 0]] = True
    starts = np.flatnonzero(starts)
    return starts, np.searchsorted(starts, part.offsets)


def draws(doc_id: Column) -> Column:
    """Four numbers below 2**32 from a hash of doc_id; a missing one counts as an empty text."""
    digits = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*(F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def fill_in_middle(documents: DataFrame) -> DataFrame:
    """Transform the texts of ``documents`` (doc_id, text); one row each, other columns are ignored.

    Returns doc_id, n (units), form, prefix_chars and middle_chars (null if plain)
    and output. A null text counts as empty. Empty texts, texts that hold a
    sentinel and the share not to be transformed stay plain. Rows with the same
    doc_id are cut alike, in units; an empty table gives an empty one.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = batch.column("draws").flatten().to_numpy().reshape(-1, 4)
            for part in slices(batch.column("text")):
                own = drawn[part.first:part.first + len(part)]
                starts, bounds = find_units(part)
                n = np.diff(bounds)
                cuts = np.sort(own[:, :2] % (n + 1)[:, None], axis=1)
                ends = np.append(starts, len(part.data))
                places = np.where(cuts < n[:, None], ends[bounds[:-1, None] + cuts], part.offsets[1:, None])
                chars = np.concatenate([[0], np.cumsum(part.data & 0xC0 != 0x80)])
                lengths = np.diff(chars[np.column_stack([part.offsets[:-1], places])], axis=1)
                raw, forms, outputs = part.data.tobytes(), [], []
                for i, (start, end) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
                    text = bytearray(raw[start:end])
                    plain = not text or own[i, 2] % 100 >= TRANSFORMED or any(s in text for s in (PREFIX, MIDDLE, SUFFIX))
                    forms.append("plain" if plain else "spm" if own[i, 3] % 100 < SUFFIX_FIRST else "psm")
                    if not plain:
                        rotate_in(text, *(places[i] - start).tolist(), forms[-1])
                    outputs.append(text.decode())
                plain = np.array(forms) == "plain"
                yield pa.record_batch([
                    batch.column("doc_id").slice(part.first, len(part)).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(forms, pa.string()),
                    pa.array(lengths[:, 0], pa.int64(), mask=plain), pa.array(lengths[:, 1], pa.int64(), mask=plain),
                    pa.array(outputs, pa.string())], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_batches(documents.select("doc_id", "text", draws(F.col("doc_id")).alias("draws")), transform, TRANSFORMED_COLUMNS)


def restore_texts(transformed: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with ``text``, rebuilt from output and form alone."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for form, output in zip(batch.column("form").to_pylist(), batch.column("output")):
                text = bytearray(output.as_buffer())
                if form != "plain":
                    rotate_back(text, form)
                texts.append(text.decode())
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return map_batches(transformed, restore, TRANSFORMED_COLUMNS + ", text string")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all documents, rebuild their texts, and describe both."""
    digest = lambda column: F.sha2(F.encode(column, "UTF-8"), 256)
    return restore_texts(fill_in_middle(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest("output").alias("output_sha256"), digest("text").alias("restored_sha256"))
