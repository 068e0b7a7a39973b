"""Exact Jaccard similarity join of documents over five-word shingles.

Jaccard distance is a metric, but almost all pairs of documents lie at its
maximum, so pivots can only tell documents apart where they share something.
The first pivots are therefore single shingles: a document belongs to the
regions of the few shingles, rarest kind first, of which a partner within the
distance must have one. Within a region, counts of shingles by hash range bound
the distances from below and rule out pairs that merely share a passage; what
may still be similar forms a cluster, across regions. Each cluster is then joined
recursively: pivot documents divide it into Voronoi cells, each cell also takes
the documents near its border that the triangle inequality allows to have
partners in it, and documents that are already connected are not compared again.

Documents with the same shingles are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macroseries.llm.components import connected_components
from macroseries.llm.tables import map_batches, read_table, stored
from macroseries.llm.words import LOWER, Slice, find_words, mix, slices, span_hashes

SHINGLE_WORDS = 5
#: Linked documents share at least so many percent of the union of their shingles.
PERCENT = 80
#: Up to this size, all pairs of a region are listed.
SMALL_REGION = 12
#: Documents of each of the two sides that are joined in one task at a time.
CELL = 2000
#: Least numbers in a profile, which counts a set's shingles by hash range, and the shingles a range should have at most.
#: Profiles tell apart sets that are surely not similar; chance differences hide that if a range has too many shingles.
PROFILE, RANGE_SHINGLES = 128, 8
#: Larger regions (in documents, or bytes of profiles) are searched in parts of this size, and the parts count as one cluster.
PROFILED_REGION, PROFILED_BYTES = 10_000, 64 << 20
#: Bits of a bitmap, which has this size for any corpus.
BITMAP_BITS = 1 << 23
#: A shingle is crowded if, among the documents of some batch, at least so many and such a share have it.
CROWDED, CROWDED_SHARE = 4, 0.0005


def document_shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each document, and where each document's start."""
    words = find_words(part)
    hashes = span_hashes(LOWER[part.data], words.starts, words.ends)
    n_words = np.diff(words.bounds)
    document = np.repeat(np.arange(len(part)), n_words)
    place = np.arange(len(hashes)) - words.bounds[:-1][document]
    starts = np.flatnonzero(place <= np.maximum(n_words[document] - SHINGLE_WORDS, 0))
    document = document[starts]
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    size = np.minimum(n_words[document], SHINGLE_WORDS)
    shingles = size.astype(np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = mix(shingles + np.where(i < size, padded[starts + i], np.uint64(0)))
    bounds = np.searchsorted(document, np.arange(len(part) + 1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        shingles[start:end].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def profile_bits(sizes: np.ndarray) -> np.ndarray:
    """Leading bits of a shingle that tell its range in the profile of a set of each of the given sizes."""
    least = PROFILE.bit_length() - 1
    return least + np.ceil(np.log2(np.maximum(sizes / (RANGE_SHINGLES * PROFILE), 1))).astype(np.int64)


def bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all ``key`` values (hashes) set."""
    slots = keys.select(F.pmod("key", F.lit(BITMAP_BITS)).alias("slot"))
    bits = (slots.groupBy(F.floor(F.col("slot") / 64).cast("int").alias("at"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    out = np.zeros(BITMAP_BITS // 64, np.int64)
    out[bits["at"]] = bits["bits"]
    return out.view(np.uint64)


def in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(BITMAP_BITS - 1)
    return bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) == 1


def _crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.sort(np.concatenate([document_shingles(part)[0] for part in slices(batch.column("text"))] or [np.zeros(0, np.uint64)]))
        least = int(max(CROWDED, CROWDED_SHARE * batch.num_rows))
        if len(found) >= least:
            keys = np.unique(found[least - 1:][found[least - 1:] == found[:len(found) - least + 1]])
            yield pa.record_batch({"key": np.unique(keys & np.uint64(BITMAP_BITS - 1)).astype(np.int64)})


def shingle_sets(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, ``node`` (a hash of its set; null if empty), its
    ``profile`` and ``pivots``, the shingles whose regions it belongs to.

    Two sets that share enough have a common shingle among the first n - need + 1
    of each, in any order that is the same for all; crowded shingles come last.
    Of copies in one batch, the first alone has pivots.
    """
    crowded = documents.sparkSession.sparkContext.broadcast(bitmap(map_batches(documents.select("text"), _crowded, "key long")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                shingles, bounds = document_shingles(part)
                sizes = np.diff(bounds)
                document = np.repeat(np.arange(len(part)), sizes)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
                nodes = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
                last = in_bitmap(crowded.value, shingles)
                after = np.concatenate([[0], np.cumsum(last)])
                common = after[:-1] - after[bounds[:-1]][document]
                place = np.arange(len(shingles)) - bounds[:-1][document] - common
                rare = sizes - (after[bounds[1:]] - after[bounds[:-1]])
                place = np.where(last, rare[document] + common, place)
                pivots = sizes - -(-sizes * PERCENT // 100) + 1
                first = np.zeros(len(part), bool)
                first[np.unique(nodes, return_index=True)[1]] = True
                chosen = (place < pivots[document]) & first[document]
                ends = np.concatenate([[0], np.cumsum(chosen)])[bounds]
                bits = profile_bits(sizes)
                starts = np.concatenate([[0], np.cumsum(1 << bits)])
                ranges = starts[document] + (shingles >> (64 - bits).astype(np.uint64)[document]).astype(np.int64)
                profiles = np.minimum(np.bincount(ranges, minlength=starts[-1]), 255).astype(np.uint8)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first, len(part)), "n_shingles": sizes.astype(np.int64),
                    "node": pa.array(nodes.view(np.int64), mask=sizes == 0),
                    "profile": pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(profiles)]),
                    "pivots": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles[chosen].view(np.int64)))})

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), sets, "doc_id long, n_shingles long, node long, profile binary, pivots array<bigint>")


def _profiles(column: pa.Array, ranges: int) -> np.ndarray:
    """Profiles as rows of ``ranges`` numbers; those with more have neighbouring ranges added up."""
    values, own = column.to_pylist(), pc.binary_length(column).to_numpy()
    out = np.empty((len(values), ranges), np.int16)
    for length in np.unique(own):
        rows = np.flatnonzero(own == length)
        counts = np.frombuffer(b"".join(values[i] for i in rows), np.uint8)
        out[rows] = counts.reshape(len(rows), ranges, -1).sum(axis=2, dtype=np.int16)
    return out


def may_be_similar(one: np.ndarray, other: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets can be similar enough by their profiles: ``sizes`` is the sum of both sizes.

    Profiles differ by at most as many shingles as only one of the sets has.
    """
    return np.abs(one - other).sum(axis=-1, dtype=np.int64) * (100 + PERCENT) <= sizes * (100 - PERCENT)


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        ranges = np.minimum(*(pc.binary_length(batch.column(c)).to_numpy() for c in ("profile_a", "profile_b")))
        possible = np.zeros(len(sizes), bool)
        for count in np.unique(ranges):
            rows = np.flatnonzero(ranges == count)
            some = batch.take(pa.array(rows))
            possible[rows] = may_be_similar(_profiles(some.column("profile_a"), count), _profiles(some.column("profile_b"), count), sizes[rows])
        yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))


def _groups(batches: Iterator[pa.RecordBatch], key: str, most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Runs of rows with the same key, and whether each is the whole run; runs of over ``most`` rows come in parts."""
    held, split = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        keys = rows.column(key).to_numpy()
        start = 0
        for end in np.flatnonzero(np.diff(keys)) + 1:
            yield rows.slice(start, end - start), keys[start] != split
            start = end
        held = rows.slice(start)
        if most and (held.num_rows > most or held.nbytes > PROFILED_BYTES):
            yield held, False
            held, split = None, keys[-1]
    if held is not None and held.num_rows:
        yield held, held.column(key)[0].as_py() != split


def _region_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by region: edges (a, b) that connect all documents of a region that may be similar.

    Goes from document to document, and compares each only with those not reached yet.
    """
    hub = None
    for rows, whole in _groups(batches, "region", PROFILED_REGION):
        column, n, nodes = rows.column("profile").combine_chunks(), rows.column("n").to_numpy(), rows.column("node").to_numpy()
        profiles = _profiles(column, pc.min(pc.binary_length(column)).as_py())
        rest, a, b = np.arange(len(nodes)), [], []
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                one = reached.pop()
                near = may_be_similar(profiles[one], profiles[rest], n[one] + n[rest])
                a.append(np.full(near.sum(), nodes[one]))
                b.append(nodes[rest[near]])
                reached.extend(rest[near])
                rest = rest[~near]
        region = rows.column("region")[0].as_py()
        if not whole:
            hub = hub if hub and hub[0] == region else (region, nodes[0])
            a.append(np.full(len(nodes), hub[1]))
            b.append(nodes)
        yield pa.record_batch({"a": np.concatenate([np.zeros(0, np.int64), *a]), "b": np.concatenate([np.zeros(0, np.int64), *b])})


def _region_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (pivot, node, n) sorted by pivot and node: pairs (a, b) of small regions, and the
    members of larger ones as (pivot, a, n)."""
    names = ["pivot", "node", "n"]
    rest = np.zeros((3, 0), np.int64)
    last_large = None

    def distinct(rows: np.ndarray) -> np.ndarray:
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        return rows[:, new]

    def emit(rows: np.ndarray) -> pa.RecordBatch:
        nonlocal last_large
        pivot, node, n = rows
        opening = np.flatnonzero(np.diff(pivot, prepend=pivot[:1] - 1))
        sizes = np.diff(np.append(opening, len(pivot)))
        large = np.repeat((sizes > SMALL_REGION) | (pivot[opening] == last_large), sizes)
        if len(pivot):
            last_large = pivot[-1] if large[-1] else None
        a, b = [], []
        for gap in range(1, SMALL_REGION):
            near = np.flatnonzero((pivot[gap:] == pivot[:-gap]) & ~large[gap:])
            fit = np.minimum(n[near], n[near + gap]) * 100 >= np.maximum(n[near], n[near + gap]) * PERCENT
            a.append(node[near[fit]])
            b.append(node[near[fit] + gap])
        a, b = np.concatenate(a), np.concatenate(b)
        pairs = np.unique(np.stack([a, b]), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        none, k = np.zeros(pairs.shape[1], np.int64), int(large.sum())
        return pa.record_batch({"pivot": np.concatenate([none, pivot[large]]), "a": np.concatenate([pairs[0], node[large]]),
                                "b": pa.array(np.concatenate([pairs[1], np.zeros(k, np.int64)]), mask=np.arange(len(none) + k) >= len(none)),
                                "n": np.concatenate([none, n[large]])})

    for batch in batches:
        rows = distinct(np.concatenate([rest, np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in names])], axis=1))
        ready = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        if rows.shape[1] - ready > 100 * SMALL_REGION:
            ready = rows.shape[1] - SMALL_REGION - 1  # a large region need not be held until it ends
        rest = rows[:, ready:]
        yield emit(rows[:, :ready])
    yield emit(rest)


def overlaps(one: np.ndarray, others: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many elements of the sorted set ``one`` each of the concatenated sets has."""
    found = one[np.minimum(np.searchsorted(one, others), len(one) - 1)] == others
    return np.diff(np.concatenate([[0], np.cumsum(found)])[bounds])


def join_region(sets: list[np.ndarray], groups: np.ndarray) -> list[tuple[int, int]]:
    """Links between documents of one region that connect all its linked documents.

    ``groups`` says which documents are connected already. Exact: every pair
    within the distance ends up connected.
    """
    groups, links = groups.copy(), []
    reach = 1 - PERCENT / 100 + 1e-9
    sizes = np.array([len(x) for x in sets])
    bits = int(profile_bits(sizes.max()))
    profiles = np.stack([np.minimum(np.bincount((x >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8) for x in sets]).astype(np.int16)

    def compare(pivot: int, members: np.ndarray) -> np.ndarray:
        own = [sets[i] for i in members]
        shared = overlaps(sets[pivot], np.concatenate(own), np.concatenate([[0], np.cumsum(sizes[members])]))
        union = sizes[members] + len(sets[pivot]) - shared
        for i in members[shared * 100 >= union * PERCENT]:
            if groups[i] != groups[pivot]:
                links.append((pivot, int(i)))
                groups[groups == groups[i]] = groups[pivot]
        return 1 - shared / union

    def join(members: np.ndarray) -> None:
        if len(np.unique(groups[members])) < 2:
            return
        if len(members) > 32:
            pivots = members[np.linspace(0, len(members) - 1, 4).astype(int)]
            apart = np.stack([compare(int(p), members) for p in pivots])
            rest = ~np.isin(members, pivots)
            cells = (apart <= apart.min(axis=0) + 2 * reach) & rest
            if cells.sum() <= 1.3 * len(members):
                for cell in cells:
                    join(members[cell])
                return
            members = members[rest]  # the borders take in too much
        members = members[np.argsort(np.bincount(groups)[groups[members]], kind="stable")]
        for i, one in enumerate(members):  # those of small groups first: the largest group is not compared with itself
            others = members[i + 1:]
            others = others[groups[others] != groups[one]]
            others = others[may_be_similar(profiles[one], profiles[others], sizes[one] + sizes[others])]
            if len(others):
                compare(int(one), others)

    join(np.arange(len(sets)))
    return links


def _sets_of(texts: pa.Array) -> list[np.ndarray]:
    return [x for part in slices(texts) for shingles, bounds in [document_shingles(part)] for x in np.split(shingles, bounds[1:-1])]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(_sets_of(batch.column("text_a")), _sets_of(batch.column("text_b"))):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(shared * 100 >= (len(one) + len(other) - shared) * PERCENT)
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _cell_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by cell: the links found in each cell."""
    for rows, _ in _groups(batches, "cell"):
        nodes = rows.column("node").to_numpy()
        links = join_region(_sets_of(rows.column("text").combine_chunks()), np.unique(rows.column("component").to_numpy(), return_inverse=True)[1])
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": nodes[a], "b": nodes[b]})


def _texts_of(documents: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of the given nodes, stored as (node, text)."""
    firsts = sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    firsts = stored(firsts, "near-duplicate-nodes")
    wanted = documents.sparkSession.sparkContext.broadcast(bitmap(firsts.select(F.xxhash64("doc_id").alias("key"))))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id", "text"]).filter(pa.array(in_bitmap(wanted.value, batch.column("key").to_numpy().view(np.uint64))))

    some = map_batches(documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.col("doc_id").cast("long")).alias("key")), choose, "doc_id long, text string")
    return stored(some.join(firsts, "doc_id").dropDuplicates(["node"]).select("node", "text"), "near-duplicate-texts")


def similar_documents(documents: DataFrame) -> DataFrame:
    """The groups of similar documents: doc_id, n_shingles and component_id, the smallest
    doc_id reachable by links, for every row of ``documents`` (doc_id, text).

    A null or blank text has no shingles and is linked with nothing. Rows without
    a doc_id have no component_id unless linked to one that has. doc_id must be
    unique among different texts. Other columns are ignored.
    """
    sets = stored(shingle_sets(documents), "shingle-sets")
    members = sets.select("node", F.col("n_shingles").alias("n"), F.explode("pivots").alias("pivot"))
    regions = stored(map_batches(members.select("pivot", "node", "n").repartition("pivot").sortWithinPartitions("pivot", "node"),
                                 _region_pairs, "pivot long, a long, b long, n long").distinct(), "regions")
    # Sets whose sizes are in the same or neighbouring classes can be linked, so each set joins its own class and the next.
    size_class = F.floor(F.log("n") / F.log(F.lit(100 / PERCENT))).cast("int")
    large = regions.where("b is null").select(F.col("a").alias("node"), "n", "pivot", F.explode(F.array(size_class, size_class + 1)).alias("size_class"))
    large = large.withColumn("region", F.xxhash64("pivot", "size_class")).select("region", "node", "n")
    profiles = stored(sets.where(F.size("pivots") > 0).groupBy("node").agg(F.any_value("n_shingles").alias("n"), F.any_value("profile").alias("profile")), "profiles")
    within = map_batches(large.join(profiles.select("node", "profile"), "node").repartition("region").sortWithinPartitions("region"),
                         _region_clusters, "a long, b long")
    side = lambda name: profiles.toDF(name, f"n_{name}", f"profile_{name}")
    pairs = map_batches(regions.where("b is not null").select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b"), _possible_pairs, "a long, b long")
    clusters = connected_components(pairs.union(within)).withColumnRenamed("component", "cluster")
    texts = _texts_of(documents, sets, clusters.select("node"))
    stars = clusters.where("node <> cluster").join(texts.toDF("node", "text_a"), "node").join(texts.toDF("cluster", "text_b"), "cluster")
    links = stored(map_batches(stars.select(F.col("node").alias("a"), F.col("cluster").alias("b"), "text_a", "text_b"), _linked, "a long, b long"), "links")
    further = _links_in_clusters(clusters, connected_components(links), texts)
    return _with_component_ids(sets, connected_components(links.union(further)))


def _links_in_clusters(clusters: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect further components of clusters.

    A cell holds a whole cluster, or a part of its largest component with a part of
    the other documents, or two parts of those.
    """
    rows = clusters.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sides = rows.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    sizes = sides.groupBy("cluster").agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
    parts = lambda n: F.ceil(n / CELL).cast("int")
    unfinished = stored(sizes.where("components > 1").select("cluster", F.col("main.component").alias("main"), parts(F.col("main.n")).alias("main_parts"),
                                                         parts(F.col("n") - F.col("main.n")).alias("other_parts")), "unfinished-clusters")
    placed = rows.join(unfinished, "cluster").withColumn("is_main", F.col("component") == F.col("main"))
    own = F.pmod(F.xxhash64("node"), F.when(F.col("is_main"), F.col("main_parts")).otherwise(F.col("other_parts"))).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cells = F.when(F.col("is_main"), F.transform(upto("other_parts"), lambda i: F.xxhash64("cluster", i, F.lit(-1), "own"))).otherwise(F.concat(
        F.transform(upto("main_parts"), lambda j: F.xxhash64("cluster", "own", F.lit(-1), j)),
        F.when(F.col("other_parts") > 1, F.transform(upto("other_parts"), lambda k: F.xxhash64("cluster", F.least("own", k), F.greatest("own", k))))
        .otherwise(F.array().cast("array<bigint>"))))
    spread = placed.withColumn("own", own).select("node", "component", F.explode(cells).alias("cell")).join(texts, "node")
    ordered = spread.select("cell", "node", "component", "text").repartition("cell").sortWithinPartitions("cell")
    return stored(map_batches(ordered, _cell_links, "a long, b long"), "further-links")


def _with_component_ids(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Name each component after its smallest doc_id."""
    narrow = sets.select("doc_id", "n_shingles", "node")
    named = (narrow.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("lowest"))
             .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = named.select("node", "component").join(lowest, "component").select("node", "component_id")
    return narrow.join(ids, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group: the one with the smallest doc_id.

    Of rows with the same doc_id and text, one stays. Rows without a doc_id all stay.
    """
    groups = stored(similar_documents(documents), "similar-documents")
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = stored(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-documents")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of similar documents among all documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
