"""Dropping lines that repeat across documents, by a log-template tree.

Lines descend a tree of fixed depth: by their number of words, then by their
first words. In a leaf, lines that agree in most places share a template, whose
other places are variable fields. A template that recurs in otherwise different
documents is boilerplate and its lines are dropped. Copies of one document
repeat all of each other's lines; to tell them apart, each line carries minimum
hashes of the rest of its document, of which copies share more than half.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table, stored
from macroseries.llm.words import LOWER, Slice, find_words, mix, slices, span_hashes

#: Documents, not copies of each other, in which a dropped template occurs at least.
MIN_DOCUMENTS = 3
#: Shorter lines are kept; lines of fewer words than GENERAL_WORDS have no variable fields but numbers.
MIN_WORDS, GENERAL_WORDS = 3, 8
#: First words that the tree branches on.
LEADING_WORDS = 3
#: Places of a template; longer lines have several words in a place. Share of places that must agree.
PLACES, AGREEING = 16, 0.8
#: Words without a digit that lines of a template share at least, and their share of its places; other lines recur only word for word.
FIXED_WORDS, FIXED_SHARE = 3, 0.5
#: What stands for a number among the places.
NUMBER = 1
#: Most distinct lines of frequent templates that are sent to every task; their templates take up to 150 bytes each.
SENT_LINES = 500_000
#: Minimum hashes of the rest of the document, of 16 bits each, four to a column.
ANCHORS = 32

ANCHOR_COLUMNS = [f"anchor_{i}" for i in range(ANCHORS // 4)]
LINES = "document long, number int, leaf long, line long, places binary, " + ", ".join(f"{c} long" for c in ANCHOR_COLUMNS)


def parse_lines(part: Slice, anchors: bool = True) -> dict[str, np.ndarray]:
    """The lines of a slice with at least MIN_WORDS words, as columns; words with a digit are variable if enough others stay.

    Without ``anchors``, only row, number and line.
    """
    feeds = np.flatnonzero(part.data == 10) + 1
    starts = np.sort(np.concatenate([part.offsets[:-1], feeds]))
    row = np.repeat(np.arange(len(part)), 1 + np.diff(np.searchsorted(feeds, part.offsets, "right")))
    number = np.arange(len(row)) - np.searchsorted(row, row)
    words = find_words(part)
    data = LOWER[part.data]
    hashes = span_hashes(data, words.starts, words.ends)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    exact = hashes.copy()
    hashes[digits[words.ends] > digits[words.starts]] = NUMBER

    line = np.searchsorted(starts, words.starts, "right") - 1
    counts = np.bincount(line, minlength=len(starts))
    long = counts >= MIN_WORDS
    used = long[line]
    hashes, exact, line = hashes[used], exact[used], line[used]
    counts, row, number = counts[long], row[long], number[long]
    if not len(counts):
        return {}
    line = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    worded = np.add.reduceat((hashes != NUMBER).astype(np.int64), first)
    general = worded >= np.maximum(FIXED_WORDS, FIXED_SHARE * counts)
    hashes = np.where(general[line], hashes, exact)
    position = np.arange(len(line)) - first[line]
    placed = mix(hashes + position.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))

    lines = mix(np.add.reduceat(placed, first))
    if not anchors:
        return {"row": row, "number": number, "line": lines.view(np.int64)}

    place = np.where(counts[line] <= PLACES, position, position * PLACES // counts[line])
    begins = np.flatnonzero(np.diff(line * PLACES + place, prepend=-1))
    places = np.zeros((len(counts), PLACES), np.uint16)
    numbers = np.logical_and.reduceat(hashes == NUMBER, begins)
    places[line[begins], place[begins]] = np.where(numbers, NUMBER, np.maximum(mix(np.add.reduceat(placed, begins)) >> np.uint64(48), NUMBER + 1))
    leaf = mix(counts.astype(np.uint64))
    for i in range(LEADING_WORDS):
        leaf = mix(leaf + hashes[first + i])
    leaf = np.where(general, leaf, lines)

    pairs = mix(exact + np.roll(exact, -1) * np.uint64(3))
    opening = np.flatnonzero(np.diff(row, prepend=-1))
    document = np.cumsum(np.diff(row, prepend=-1) > 0) - 1
    columns = {name: np.zeros(len(counts), np.uint64) for name in ANCHOR_COLUMNS}
    for i in range(ANCHORS):
        least = np.minimum.reduceat(pairs * np.uint64((2 * i * 0x9E3779B97F4A7C1 + 1) % 2 ** 64), first)
        lowest = np.minimum.reduceat(least, opening)[document]
        others = np.minimum.reduceat(np.where(least == lowest, np.uint64(2 ** 64 - 1), least), opening)[document]
        columns[ANCHOR_COLUMNS[i // 4]] |= (mix(np.where(least == lowest, others, lowest)) & np.uint64(0xFFFF)) << np.uint64(16 * (i % 4))
    return {"row": row, "number": number.astype(np.int32), "leaf": leaf.view(np.int64),
            "line": lines.view(np.int64), "places": places} | {name: values.view(np.int64) for name, values in columns.items()}


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            if found := parse_lines(part):
                keys = batch.column("document").slice(part.first, len(part)).take(pa.array(found.pop("row")))
                places = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * PLACES), len(keys), [None, pa.py_buffer(found.pop("places"))])
                yield pa.record_batch({"document": keys, "number": found.pop("number"), "leaf": found.pop("leaf"), "line": found.pop("line"),
                                       "places": places.cast(pa.binary())} | found)


class Leaf:
    """The templates of one leaf; a place is variable once lines of the template differ there."""

    def __init__(self):
        self.names = np.zeros(0, np.int64)
        self.places = np.zeros((0, PLACES), np.uint16)
        self.fixed = np.zeros((0, PLACES), bool)

    def assign(self, line: int, places: np.ndarray) -> int:
        """The name of the template that the line belongs to, a new one if none agrees well enough."""
        used = np.count_nonzero(places)
        if used >= GENERAL_WORDS and len(self.names):
            same = (self.places == places) & self.fixed & (places > 0)
            worded = (same & (places != NUMBER)).sum(axis=1)
            agree = np.where(worded >= max(FIXED_WORDS, FIXED_SHARE * used), same.sum(axis=1), 0)
            best = int(agree.argmax())
            if agree[best] >= AGREEING * used:
                self.fixed[best] &= self.places[best] == places
                return int(self.names[best])
        self.names = np.append(self.names, line)
        self.places = np.vstack([self.places, places])
        self.fixed = np.vstack([self.fixed, np.ones(PLACES, bool)])
        return line


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted by leaf, distinct lines get the name of their template."""
    current, leaf = None, Leaf()
    for batch in batches:
        names = []
        places = [np.frombuffer(x, np.uint16) for x in batch.column("places").to_pylist()]
        for key, line, own in zip(batch.column("leaf").to_pylist(), batch.column("line").to_pylist(), places):
            if key != current:
                current, leaf = key, Leaf()
            names.append(leaf.assign(line, own))
        yield pa.record_batch({"line": batch.column("line"), "template": pa.array(names, pa.int64()), "n": batch.column("n")})


def recurring_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The hashes of lines whose templates recur in documents that are not copies of each other.

    Up to SENT_LINES lines of frequent templates are sent to the tasks, so that neither
    all lines nor all documents of one template are shuffled to find the copies.
    """
    distinct = lines.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.any_value("places").alias("places"))
    crowded = distinct.groupBy("leaf").agg(F.sum("n").alias("total")).where(F.col("total") >= min_documents)
    ordered = (distinct.join(crowded, "leaf", "left_semi").repartition("leaf")
               .sortWithinPartitions("leaf", F.desc("n"), "line").select("leaf", "line", "places", "n"))
    every = stored(map_batches(ordered, _templates, "line long, template long, n long"), "line-templates")
    frequent = every.groupBy("template").agg(F.sum("n").alias("total")).where(F.col("total") >= min_documents)
    names = stored(every.select("line", "template").join(frequent, "template", "left_semi"), "frequent-templates")
    sent = F.broadcast if names.count() <= SENT_LINES else lambda df: df
    found = lines.select("document", "line", *ANCHOR_COLUMNS).join(sent(names), "line")
    one = F.struct("document", *ANCHOR_COLUMNS)
    ends = found.groupBy("template").agg(F.min(one).alias("first"), F.max(one).alias("last"))
    equal = lambda end, c, bits: (F.shiftrightunsigned(F.col(c).bitwiseXOR(F.col(end)[c]), bits).bitwiseAND(F.lit(0xFFFF)) == 0).cast("int")
    agreeing = lambda end: reduce(add, (equal(end, c, bits) for c in ANCHOR_COLUMNS for bits in (0, 16, 32, 48)))
    apart = lambda end: F.sum((agreeing(end) <= ANCHORS // 2).cast("int"))
    often = (found.join(sent(ends), "template").groupBy("template").agg(F.least(apart("first"), apart("last")).alias("others"))
             .where(F.col("others") >= min_documents - 1))
    return names.join(often, "template", "left_semi").select("line")


def _flag_by_hash(recurring: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """A function that flags, for each text, its lines whose hash is in ``recurring`` (sorted), up to the last of them."""
    def flag(texts: pa.Array) -> pa.Array:
        flags, ends = [], np.zeros(len(texts), np.int32)
        for part in slices(texts):
            if found := parse_lines(part, anchors=False):
                places = np.minimum(np.searchsorted(recurring, found["line"]), len(recurring) - 1)
                gone = recurring[places] == found["line"]
                rows, numbers = found["row"][gone], found["number"][gone]
                sizes = np.zeros(len(part), np.int64)
                np.maximum.at(sizes, rows, numbers + 1)
                own = np.zeros(int(sizes.sum()), bool)
                own[(np.cumsum(sizes) - sizes)[rows] + numbers] = True
                flags.append(own)
                ends[part.first:part.first + len(part)] = sizes
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ends)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, bool), *flags])))
    return flag


def _flag_by_join(documents: DataFrame, lines: DataFrame, recurring: DataFrame) -> DataFrame:
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    dropped = (lines.select("document", "number", "line").join(recurring, "line", "left_semi")
               .groupBy("document").agg(F.collect_set("number").alias("numbers")))
    flags = F.transform(F.sequence(F.lit(0), F.array_max("numbers")), lambda i: F.array_contains("numbers", i))
    return rows.join(dropped, "document", "left").select("row", F.coalesce(flags, F.array().cast("array<boolean>")).alias("gone"))


def drop_recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with boilerplate lines removed from ``text``, and their number in ``dropped_lines``.

    Every row stays, with all its columns; ``n_chars``, if there is one, is updated.
    A null text stays null, and a text may become empty. Repeated rows are
    treated alike. Needs doc_id and text; a column named dropped_lines is replaced.

    Up to SENT_LINES recurring lines are sent to the tasks as hashes, so that no text
    is shuffled. More of them are joined to the documents they stand in.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("document"), "text")
    lines = stored(map_batches(texts, _lines, LINES), "lines")
    recurring = stored(recurring_lines(lines, min_documents), "recurring-lines")
    if 0 < recurring.count() <= SENT_LINES:
        flag = F.arrow_udf(_flag_by_hash(np.unique(recurring.toArrow()["line"].to_numpy())), "array<boolean>")
        rows = documents.select(F.struct("*").alias("row"), flag("text").alias("gone"))
    else:
        rows = _flag_by_join(documents, lines, recurring)
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.coalesce(F.get("gone", i), F.lit(False))), "\n")
    rows = rows.withColumn("new_text", F.when(F.size("gone") == 0, F.col("row.text")).otherwise(kept))
    columns = {"text": F.col("new_text")}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.when(F.size("gone") == 0, F.col("row.n_chars")).otherwise(F.char_length("new_text"))
    return rows.select(*(columns.get(c, F.col("row")[c]).alias(c) for c in documents.columns if c != "dropped_lines"),
                       F.size(F.filter("gone", lambda x: x)).alias("dropped_lines"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))
