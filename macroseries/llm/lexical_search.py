"""Ranked lexical search: the best documents for each item, by an exact integer score.

An item's score for a document is an inner product: the weights of the item's terms
times the document's impacts, which grow with a term's count and fall with the
document's length. A document is thus a sparse point that says what each term adds
to the score, and the score is the sum of its coordinates.

Documents are searched where they lie: each task puts its points into balls. No
document in a ball can score more than the ball's centre plus its radius times the
root of the number of terms. The most promising ball is opened first and parted
into two smaller ones, until no ball can hold a better document than those found.
Documents in the smallest balls are scored in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table, stored
from macroseries.llm.words import LOWER, Slice, find_words, slices, span_hashes

#: Bytes of terms, in lower case; all others separate terms and become a space.
TERM_BYTES = np.where([b >= 128 or chr(b).isalnum() for b in range(256)], LOWER, 0x20).astype(np.uint8)
#: Items are searched in blocks of about so many characters; the documents are read once for each block.
BLOCK_CHARS = 4_000_000
#: Most documents of one tree, and of a ball that is not parted.
TREE, LEAF = 8192, 128
#: Factor of a bound, far above the rounding of the doubles added up in it.
MARGIN = 1 + 2.0 ** -30


def find_terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a slice's terms in order, and the terms' bounds by document."""
    folded = Slice(part.first, TERM_BYTES[part.data], part.offsets)
    terms = find_words(folded)
    return span_hashes(folded.data, terms.starts, terms.ends), terms.bounds


def count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and how often it has those of ``vocabulary`` (sorted hashes).

    Returns doc_id, n_terms, terms (places in the vocabulary) and counts.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, bounds = find_terms(part)
                places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[places] == hashes
                owners = np.repeat(np.arange(len(part)), np.diff(bounds))
                pairs, counts = np.unique(owners[known] * len(vocabulary) + places[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
                lists = (pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % len(vocabulary), counts))
                yield pa.record_batch([batch.column("doc_id").slice(part.first, len(part)).cast(pa.int64()), pa.array(np.diff(bounds), pa.int64()), *lists],
                                      ["doc_id", "n_terms", "terms", "counts"])

    return map_batches(documents.select("doc_id", "text"), scan, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Best:
    """The best documents so far for one item: highest score first, then smallest doc_id."""

    def __init__(self, top: int):
        self.top = top
        self.scores = self.doc_ids = np.zeros(0, np.int64)
        self.least = 1  # what a document must score to count

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.append(self.scores, scores), np.append(self.doc_ids, doc_ids)
        order = np.lexsort((doc_ids, -scores))[:self.top]
        order = order[scores[order] > 0]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        if len(order) == self.top:
            self.least = int(self.scores[-1])


def search_balls(points: np.ndarray, doc_ids: np.ndarray, best: Best) -> int:
    """Add to ``best`` the documents with the largest sums of ``points`` (documents, terms; integers).

    Returns how many documents were scored; the others were in balls that could not hold a better one.
    """
    places, order, waiting, scored = points.astype(float), count(), [], 0

    def wait(rows: np.ndarray, most: float) -> None:
        own = places[rows]
        centre = own.mean(axis=0)
        away = own - centre
        squares = np.einsum("ij,ij->i", away, away)
        bound = (centre.sum() + math.sqrt(points.shape[1] * squares.max())) * MARGIN
        heappush(waiting, (-min(bound, most), next(order), rows, own, squares))

    if len(points):
        wait(np.arange(len(points)), math.inf)
    while waiting and -waiting[0][0] >= best.least:
        bound, _, rows, own, squares = heappop(waiting)
        if len(rows) <= LEAF or not squares.any():
            best.add(points[rows].sum(axis=1), doc_ids[rows])
            scored += len(rows)
            continue
        far = own[squares.argmax()]
        away = own - far
        opposite = own[np.einsum("ij,ij->i", away, away).argmax()]
        for half in np.array_split(np.argpartition(own @ (far - opposite), len(rows) // 2), 2):
            wait(rows[half], -bound)
    return scored


def best_documents(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_documents: int, n_terms: int, top: int) -> DataFrame:
    """The ``top`` documents of each task for each item: item (its place in the list), doc_id, score.

    ``items`` holds the terms of each item, as places in the vocabulary that
    ``weights`` and the rows of ``count_terms`` refer to.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in items]
        for batch in (whole.slice(at, TREE) for whole in batches for at in range(0, whole.num_rows, TREE)):
            terms, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            owners = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths())
            damping = 10 + 90 * batch.column("n_terms").to_numpy()[owners] * n_documents // n_terms
            adds = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping))
            order = np.argsort(terms, kind="stable")
            owners, adds, bounds = owners[order], adds[order], np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for item, own in zip(best, items):
                points = np.zeros((batch.num_rows, len(own)), np.int64)
                for column, term in enumerate(own):
                    points[owners[bounds[term]:bounds[term + 1]], column] = adds[bounds[term]:bounds[term + 1]]
                matching = np.flatnonzero(points.any(axis=1))
                search_balls(points[matching], batch.column("doc_id").to_numpy()[matching], item)
        for i, item in enumerate(best):
            yield pa.record_batch([np.full(len(item.scores), i), item.doc_ids, item.scores], ["item", "doc_id", "score"])

    return map_batches(counted.where("doc_id is not null"), search, "item long, doc_id long, score long")


def _search_block(documents: DataFrame, items: DataFrame, top: int) -> DataFrame:
    spark = items.sparkSession
    rows = items.collect()  # a block of bounded size
    found = [np.unique(hashes[a:b]) for part in slices(pa.array([r["text"] for r in rows], pa.string()))
             for hashes, bounds in [find_terms(part)] for a, b in zip(bounds, bounds[1:])]
    vocabulary = np.unique(np.concatenate([*found, np.zeros(1, np.uint64)]))
    counted = stored(count_terms(documents, vocabulary), "term-counts")
    n_documents, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequencies = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term of the block
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequencies.get(i, 0) + 1))) for i in range(len(vocabulary))])
    ranked = best_documents(counted, [np.searchsorted(vocabulary, own) for own in found], weights, n_documents, n_terms, top)
    numbers = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(F.broadcast(numbers), "item").select(
        "item_id", "rank", "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring documents (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score. Equal scores are ranked by
    doc_id. Only scores above 0 count, so items without terms, or whose terms no
    document holds, have no rows; nor has an empty table. Null texts have no terms.
    Documents without a doc_id count in the statistics but are not returned; rows
    with the same doc_id are ranked each. Other columns are ignored.
    """
    items = items.select("item_id", "text")
    chars = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    blocks = 1 + chars // BLOCK_CHARS
    return reduce(DataFrame.union, (_search_block(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), top)
                                    for block in range(blocks)))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
