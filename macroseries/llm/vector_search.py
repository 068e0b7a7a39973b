"""Approximate nearest neighbours by inner product, over balanced posting lists.

Every vector is in the list of its nearest centroid, and in those of other
centroids that are almost as near. A query finds near centroids through an
in-memory graph of them and reads the lists whose distance is within a ratio of
the nearest one's. The centroids and the ratio are fitted on a bounded sample;
every vector is indexed. Each task reads the same share of every list, list by
list, for a bounded block of queries, and returns only the best it found for each.

Inner products become distances by one more component, which brings all indexed
vectors to the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macroseries.llm.tables import map_batches, read_table, stored

NEIGHBOURS = 20
#: Vectors in the sample that centroids are fitted on, and queries that the ratio is fitted on.
SAMPLE, TRIALS = 20_000, 300
#: Vectors that a list should have, and the most lists.
LIST_SIZE, MOST_LISTS = 600, 2048
#: A vector is also put in lists at most this much farther than its nearest, in at most so many.
BORDER, COPIES = 1.03, 3
#: Share of the sample's true neighbours that the ratio must reach.
RECALL = 0.98
#: Shares that every list is split into, for any number of vectors, and most queries that a task answers on average.
SHARES, BLOCK = 16, 12_000
#: Queries and vectors that are multiplied at once.
STEP = 1000
#: Neighbours of a centroid in the graph.
DEGREE = 16


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(axis=1)[:, None] + (y ** 2).sum(axis=1) - 2 * x @ y.T, 0)


@dataclass
class CentroidGraph:
    """Centroids, and for each of them its nearest others and a few far ones."""

    centroids: np.ndarray
    length: float
    neighbours: np.ndarray = None
    ratio: float = 1.0
    width: int = 1

    def __post_init__(self):
        near = np.argsort(squared_distances(self.centroids, self.centroids), axis=1)[:, 1:DEGREE + 1]
        far = np.random.default_rng(1).integers(0, len(self.centroids), (len(self.centroids), 4))
        self.neighbours = np.concatenate([near, far], axis=1)

    def lift(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """Add the component that gives indexed vectors the same length; it is 0 for queries."""
        rest = np.sqrt(np.maximum(self.length ** 2 - (vectors ** 2).sum(axis=1), 0)) if indexed else np.zeros(len(vectors))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found and their distances, nearest first, for all points at once.

        Each step follows the links of every point's nearest unvisited find.
        """
        n, lists = len(points), len(self.centroids)
        width = min(width, lists)
        kept = min(lists, width + DEGREE)
        seen = np.full((n, lists), np.inf)
        visited = np.zeros((n, lists), bool)
        rows = np.arange(n)
        start = np.unique(np.linspace(0, lists - 1, 8).astype(int))
        seen[:, start] = squared_distances(points, self.centroids[start])
        while len(rows):
            open_ones = np.where(visited[rows], np.inf, seen[rows])
            best = open_ones.argmin(axis=1)
            limit = np.partition(seen[rows], kept - 1, axis=1)[:, kept - 1]
            going = open_ones[np.arange(len(rows)), best] <= limit
            going &= np.isfinite(open_ones[np.arange(len(rows)), best])
            rows, best = rows[going], best[going]
            visited[rows, best] = True
            links = self.neighbours[best]
            seen[rows[:, None], links] = ((self.centroids[links] - points[rows][:, None]) ** 2).sum(axis=2)
        order = np.argsort(seen, axis=1)[:, :width]
        return order, np.sqrt(np.take_along_axis(seen, order, axis=1))

    def lists_of(self, points: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (point, list) of the lists within the ratio of each point's nearest."""
        order, apart = self.search(points, width)
        point, rank = np.nonzero(apart <= np.maximum(apart[:, :1] * ratio, apart[:, :1]))
        return point, order[point, rank]


def fit_graph(sample: np.ndarray, total: int, neighbours: int = NEIGHBOURS) -> CentroidGraph:
    """Fit centroids, the pruning ratio and the search width on a sample of ``total`` vectors.

    Centroids are moved to the means of their vectors; crowded ones become less attractive, which balances the lists.
    """
    length = float(np.sqrt((sample ** 2).sum(axis=1).max()))
    points = np.concatenate([sample, np.sqrt(np.maximum(length ** 2 - (sample ** 2).sum(axis=1), 0))[:, None]], axis=1)
    lists = int(np.clip(total // LIST_SIZE, 1, min(MOST_LISTS, max(len(sample) // 8, 1))))
    random = np.random.default_rng(3)
    centroids = points[random.choice(len(points), lists, replace=False)]
    penalty = np.zeros(lists)
    for _ in range(12):
        apart = squared_distances(points, centroids)
        own = (apart + penalty).argmin(axis=1)
        sizes = np.bincount(own, minlength=lists)
        penalty += 0.05 * apart.mean() * (sizes / max(sizes.mean(), 1) - 1)
        order = np.argsort(own, kind="stable")
        used = np.flatnonzero(sizes)
        centroids[used] = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[used]) / sizes[used][:, None]
    graph = CentroidGraph(centroids, length)
    point, own = graph.lists_of(points, COPIES, BORDER)
    holds = np.zeros((len(points), lists), bool)
    holds[point, own] = True
    trials = random.choice(len(sample), min(TRIALS, len(sample)), replace=False)
    scores = sample[trials] @ sample.T
    scores[np.arange(len(trials)), trials] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :neighbours]
    apart = np.sqrt(squared_distances(graph.lift(sample[trials], False), centroids))
    relative = apart / np.maximum(apart.min(axis=1, keepdims=True), 1e-12)
    needed = np.where(holds[best], relative[:, None, :], np.inf).min(axis=2)
    graph.ratio = float(np.quantile(needed, RECALL)) + 1e-9
    graph.width = int(np.ceil((relative <= graph.ratio).sum(axis=1).max() * 1.1)) + 1
    return graph


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it is not null or zero and all components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distinct_enough(vectors: DataFrame, neighbours: int) -> DataFrame:
    """Of equal vectors, the ones with the smallest ids, as many as one query can return.

    They are picked within each batch before they are shuffled, so a vector that
    very many rows share reaches a task in a few rows per batch.
    """
    def pick(batches):
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("vec_id").to_numpy()
                own = batch.column("content").to_numpy()
                order = np.lexsort((ids, own))
                opening = np.flatnonzero(np.diff(own[order], prepend=own[order][0] - 1))
                rank = np.arange(len(order)) - np.repeat(opening, np.diff(np.append(opening, len(order))))
                yield batch.take(pa.array(order[rank <= neighbours]))

    narrow = map_batches(vectors.withColumn("content", F.xxhash64("embedding")), pick, "vec_id long, embedding array<double>, content long")
    rank = F.row_number().over(Window.partitionBy("content").orderBy("vec_id"))
    return narrow.withColumn("rank", rank).where(F.col("rank") <= neighbours + 1).drop("rank", "content")


def _with_lists(rows: DataFrame, graph, indexed: bool) -> DataFrame:
    """The vectors with the ``lists`` that hold them, or that are read for them as queries."""
    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                points = graph.value.lift(_matrix(part.column("embedding")), indexed)
                width, ratio = (COPIES, BORDER) if indexed else (graph.value.width, graph.value.ratio)
                row, own = graph.value.lists_of(points, width, ratio)
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(own, pa.int32()))
                yield pa.record_batch([part.column("vec_id"), part.column("embedding"), lists], ["vec_id", "embedding", "lists"])
    return map_batches(rows, place, "vec_id long, embedding array<double>, lists array<int>")


class QueryBlock:
    """Some queries and the best neighbours found for them so far."""

    def __init__(self, rows: pa.RecordBatch, neighbours: int, graph: CentroidGraph):
        self.ids, self.vectors, self.neighbours = rows.column("vec_id").to_numpy(), _matrix(rows.column("embedding")), neighbours
        lists = rows.column("lists")
        self.reads = np.zeros((len(self.ids), len(graph.centroids)), bool)
        self.reads[np.repeat(np.arange(len(self.ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = True
        #: Products of whole matrices differ from the exact scores by less than this.
        self.slack = 1e-12 * graph.length * np.sqrt((self.vectors ** 2).sum(axis=1))
        self.least = np.full(len(self.ids), -np.inf)
        self.query, self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def offer(self, rows: pa.RecordBatch) -> None:
        """Compare vectors, given with their ``list``, with the queries that read it."""
        ids, own, vectors = rows.column("vec_id").to_numpy(), rows.column("list").to_numpy(), _matrix(rows.column("embedding"))
        most = self.neighbours * COPIES  # a vector may come once for each of its lists
        readers = np.flatnonzero(self.reads[:, np.unique(own)].any(axis=1))
        query, row = [], []
        for start in range(0, len(readers), STEP):
            some = readers[start:start + STEP]
            rough = self.vectors[some] @ vectors.T
            rough[~self.reads[some][:, own] | (ids == self.ids[some][:, None])] = -np.inf
            least = self.least[some]
            if len(ids) > most:
                least = np.maximum(least, np.partition(rough, len(ids) - most, axis=1)[:, len(ids) - most])
            near, column = np.nonzero((rough >= (least - self.slack[some])[:, None]) & (rough > -np.inf))
            query.append(some[near])
            row.append(column)
        if query:
            query, row = np.concatenate(query), np.concatenate(row)
            self._keep(query, ids[row], (self.vectors[query] * vectors[row]).sum(axis=1))

    def _keep(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        query, found, score = np.append(self.query, query), np.append(self.found, found), np.append(self.score, score)
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
        query, found, score = query[new], found[new], score[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[rank == self.neighbours - 1]] = score[rank == self.neighbours - 1]
        best = rank < self.neighbours
        self.query, self.found, self.score = query[best], found[best], score[best]

    def best(self) -> pa.RecordBatch:
        return pa.record_batch({"query_id": self.ids[self.query], "vec_id": self.found, "score": self.score})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest ``vectors`` of each of the ``queries`` (both vec_id, embedding) by inner product.

    Returns query_id, rank, vec_id and score, ties to the smaller vec_id; a query is
    not its own neighbour. Vectors that are null, zero, not finite, without a
    vec_id, or of another length than most take no part. An empty table gives no rows.
    """
    clean = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    sizes = clean(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    same_size = lambda df: clean(df).where(F.size("embedding") == sizes["size"])
    indexed = stored(_distinct_enough(same_size(vectors), neighbours), "vectors")
    total = indexed.count()
    drawn = indexed.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / total) * (1 << 30)))).orderBy("vec_id").limit(2 * SAMPLE).toArrow()
    if drawn.num_rows <= neighbours:
        drawn = indexed.orderBy("vec_id").limit(SAMPLE).toArrow()
    graph = vectors.sparkSession.sparkContext.broadcast(fit_graph(_matrix(drawn.column("embedding").combine_chunks()), total, min(neighbours, drawn.num_rows)))

    asked = stored(_with_lists(same_size(queries), graph, False), "probes")
    blocks = -(-asked.count() // BLOCK) or 1
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    postings = _with_lists(indexed, graph, True).select("vec_id", "embedding", F.lit(None).cast("array<int>").alias("lists"), F.explode("lists").alias("list"))
    left = postings.withColumn("share", part(SHARES)).withColumn("block", upto(blocks))
    right = asked.withColumn("list", F.lit(-1)).withColumn("block", part(blocks)).withColumn("share", upto(SHARES))
    cells = left.unionByName(right).withColumn("cell", F.col("block") * SHARES + F.col("share")).drop("block", "share")

    def search(batches):
        cell, waiting, block = None, [], None
        for batch in batches:
            cells, own = batch.column("cell").to_numpy(), batch.column("list").to_numpy()
            borders = np.flatnonzero((np.diff(cells) != 0) | ((own[1:] < 0) != (own[:-1] < 0))) + 1
            for start, end in zip([0, *borders], [*borders, len(cells)]):
                if start == end:
                    continue
                if cells[start] != cell:
                    if block:
                        yield block.best()
                    cell, waiting, block = cells[start], [], None
                if own[start] < 0:  # a cell's queries come before its lists
                    waiting.append(batch.slice(start, end - start))
                elif waiting:
                    block = block or QueryBlock(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0], neighbours, graph.value)
                    for first in range(start, end, STEP):
                        block.offer(batch.slice(first, min(STEP, end - first)))
        if block:
            yield block.best()

    found = map_batches(cells.repartition("cell").sortWithinPartitions("cell", "list"), search, "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth stored vector among all of them."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
