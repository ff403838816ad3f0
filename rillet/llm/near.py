"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and has three steps.

1. Equal shingle sets fall together into one node.  Of each set the shingles that are
   rarest in the whole corpus are listed, enough of them that two similar sets share a
   listed one.  Long sets list small parts of themselves instead, as each has many rare
   shingles and would share one by chance with ever more of a growing corpus.  Nodes of
   similar size that share a listed item are candidates for each other, and connected
   candidates form a cluster.
2. The shingles of each set are hashed into groups, and the count of shingles in each group
   makes a point of its node.  Two sets share at most the sum over all groups of the smaller
   count.  An R-tree over a cluster's points is searched for each node; the search descends
   only where this sum, taken with a subtree's largest counts, can still reach the threshold.
   The pairs that it finds split the cluster into smaller ones.
3. Only then are texts brought together, a smaller cluster at a time.  The pairs that the
   tree finds there are verified on their whole shingle sets.  Nodes that are already
   connected are not compared again, so copies are never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .shared import give_back, saved
from .words import distinct, mix, pieces, shingle_sets, shingles, utf8

#: Words in a shingle, and the least similarity in percent.
SIZE = 5
LEAST_PERCENT = 80
#: Buckets in which shingles are counted to find the rare ones, and slices they are summed in.
COUNTERS = 1 << 20
SLICES = 64
#: Least number of shingles of a long set.
LONG_SET = 256
#: Groups of keys for each shuffle partition.
GROUPS_A_PARTITION = 4
#: Nodes and shingles of a cluster that are compared with as many others at once.
TILE_NODES = 512
TILE_SHINGLES = 1 << 21
#: Least number of groups of a point.  A group gets one or two shingles on average, so a count fits in a byte.
LEAST_GROUPS = 16
#: Children of a node of the R-tree.
FAN = 16


def _counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of the corpus fall into each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start, end in pieces(batch.column("text")):
                hashes, _ = shingles(*utf8(batch.column("text").slice(start, end - start)), SIZE)
                total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        squeeze = zstandard.ZstdCompressor(level=1)
        packed = [squeeze.compress(x.tobytes()) for x in np.split(total, SLICES)]
        yield pa.record_batch([pa.array(range(SLICES)), pa.array(packed)], ["slice", "counts"])
        give_back()

    def add(group: pa.Table) -> pa.Table:
        plain = zstandard.ZstdDecompressor()
        total = sum(np.frombuffer(plain.decompress(c.as_py()), np.int64) for c in group["counts"])
        return pa.table([group["slice"][:1], pa.array([total.tobytes()])], ["slice", "counts"])

    schema = "slice long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).toArrow()
    total = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for part, counts in zip(found["slice"], found["counts"]):
        total[part.as_py()] = np.frombuffer(counts.as_py(), np.int64)
    return total.ravel()


def _node(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name of each shingle set: equal sets have equal names."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _groups(size: np.ndarray) -> np.ndarray:
    """The number of groups for sets of such sizes, a power of two."""
    return 1 << np.log2(np.maximum(size, LEAST_GROUPS)).astype(np.int64)


def group_counts(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The point of each set: how many of its shingles fall into each group, more groups for larger sets."""
    size = np.diff(offsets)
    number = _groups(size)
    first = np.append(0, np.cumsum(number))
    cells = np.repeat(first[:-1], size) + (hashes >> np.uint64(32)).astype(np.int64) % np.repeat(number, size)
    return np.split(np.bincount(cells, minlength=first[-1]).astype(np.uint8), first[1:-1])


def _listed(hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The listed shingles of each set, and the number of its set.

    In any common order of all shingles, two sets of which at least ``percent`` percent are
    shared have a common one among the first n - ceil(n * percent / 100) + 1 of each.
    Long sets list their parts, and shingles only if a set that is not long may be similar.
    """
    often = np.minimum(counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)], (1 << 24) - 1).astype(np.uint64)
    keys = often << np.uint64(40) | hashes >> np.uint64(24)
    size = np.diff(offsets)
    dealt = percent >= LEAST_PERCENT  # sets that share less may have no part in common
    alone = dealt & (percent * size >= 100 * LONG_SET)
    many = np.where((size > 0) & ~alone, size + (-percent * size) // 100 + 1, 0)
    for one in np.flatnonzero(many):
        keys[offsets[one]:offsets[one + 1]].sort()
    owner = np.repeat(np.arange(len(size)), many)
    keys = keys[np.repeat(offsets[:-1] - np.cumsum(many) + many, many) + np.arange(many.sum())]
    parts, owners = _parts(hashes, offsets, percent) if dealt else (keys[:0], owner[:0])
    return np.append(keys, parts), np.append(owner, owners)


def _parts(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of small parts of each long set, and the number of its set.

    A set is dealt by hash into parts of two to four shingles on average, and parts of one
    shingle are left out.  The number of parts follows from the size of the larger set of a
    pair, so a set is also dealt as its larger partners are.  Of two sets that share at
    least 80 percent, every part escapes their differences with a chance of a third or more:
    that none of over a hundred does is rarer than two equal 64-bit hashes.
    """
    size, found = np.diff(offsets), []
    level = np.log2(np.maximum(size, 1)).astype(np.int64)
    for up in (0, 1):
        some = np.flatnonzero((size >= LONG_SET) & (100 * size >= percent << (level + up)))
        if len(some):
            number, n = 1 << (level[some] + up - 1), size[some]
            at = np.repeat(offsets[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            names = mix(hashes[at])
            first = np.cumsum(number) - number
            cell = np.repeat(first, n) + (names >> np.uint64(32)).astype(np.int64) % np.repeat(number, n)
            order = np.argsort(cell, kind="stable")
            starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
            several = np.diff(starts, append=len(cell)) > 1
            owner = some[np.searchsorted(first, cell[order][starts], side="right") - 1]
            found.append((np.add.reduceat(names[order], starts)[several], owner[several]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, owner = zip(*found)
    return np.concatenate(keys), np.concatenate(owner)


def _candidates(docs: DataFrame, percent: int) -> DataFrame:
    """Rows (id, node, size, point) of all documents and rows (node, other) of candidate pairs, in one table."""
    session = docs.sparkSession
    counts = session.sparkContext.broadcast(_counts(docs))
    buckets = GROUPS_A_PARTITION * int(session.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for start, end in pieces(batch.column("text")):
                hashes, offsets = distinct(*shingles(*utf8(batch.column("text").slice(start, end - start)), SIZE))
                node, size = _node(hashes, offsets), np.diff(offsets)
                ids = batch.column("id").slice(start, end - start).to_numpy()
                points = np.concatenate(group_counts(hashes, offsets)).tobytes()
                packed = np.concatenate([[len(ids)], ids, node, size]).astype("<i8").tobytes() + points
                rows = [(int(node[0]) % buckets, None, squeeze.compress(packed))]
                keys, owner = _listed(hashes, offsets, counts.value, percent)
                _, firsts = np.unique(node, return_index=True)
                keep = np.isin(owner, firsts)
                keys, owner = mix(keys[keep]), owner[keep]
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for b in np.flatnonzero(np.diff(edges)):
                    some = order[edges[b]:edges[b + 1]]
                    packed = (keys[some].astype("<u8").tobytes()
                              + size[owner[some]].astype("<u4").tobytes() + node[owner[some]].astype("<i8").tobytes())
                    rows.append((int(b), squeeze.compress(packed), None))
                yield pa.record_batch([pa.array(column, kind) for column, kind in
                                       zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                      ["bucket", "listed", "docs"])
        give_back()

    def match(group: pa.Table) -> pa.Table:
        plain, found, parts = zstandard.ZstdDecompressor(), [], []
        for packed in group["docs"].drop_null():
            raw = plain.decompress(packed.as_py())
            n = int(np.frombuffer(raw, "<i8", 1)[0])
            ids, node, size = np.frombuffer(raw, "<i8", 3 * n, 8).reshape(3, n)
            at = 8 + 24 * n + np.append(0, np.cumsum(_groups(size)))
            parts.append(pa.table([ids, node, size, pa.nulls(n, pa.int64()), [raw[a:b] for a, b in zip(at[:-1], at[1:])]],
                                  schema=schema))
        for packed in group["listed"].drop_null():
            raw = plain.decompress(packed.as_py())
            n = len(raw) // 20
            found.append((np.frombuffer(raw, "<u8", n), np.frombuffer(raw, "<u4", n, 8 * n).astype(np.int64),
                          np.frombuffer(raw, "<i8", n, 12 * n)))
        pairs = np.zeros((0, 2), np.int64)
        if found:
            key, size, node = map(np.concatenate, zip(*found))
            order = np.lexsort((node, size, key))
            key, size, node = key[order], size[order], node[order]
            # In order of size, similar sets are connected through those between them.
            close = np.flatnonzero((key[1:] == key[:-1]) & (node[1:] != node[:-1])
                                   & (100 * size[:-1] >= percent * size[1:]))
            pairs = np.unique(np.sort(np.stack([node[close], node[close + 1]], 1), axis=1), axis=0)
        none = pa.nulls(len(pairs), pa.int64())
        parts.append(pa.table([none, pairs[:, 0], none, pairs[:, 1], pa.nulls(len(pairs), pa.binary())], schema=schema))
        return pa.concat_tables(parts)

    schema = pa.schema([(name, pa.int64()) for name in ("id", "node", "size", "other")] + [("point", pa.binary())])
    packed = docs.mapInArrow(cut, "bucket long, listed binary, docs binary")
    return packed.groupBy("bucket").applyInArrow(match, "id long, node long, size long, other long, point binary")


class CountTree:
    """An R-tree over the counts of hashed shingles, packed from the leaves up."""

    def __init__(self, points: list[np.ndarray], sizes: np.ndarray, percent: int) -> None:
        self.percent, self.sizes = percent, sizes
        # Counts of many groups add up to those of fewer, up to the size of the whole set.
        groups, kind = min(map(len, points)), np.min_scalar_type(int(sizes.max()))
        self.points = np.array([p.reshape(-1, groups).sum(0, dtype=kind) for p in points])
        self.order = np.argsort(self.sizes, kind="stable")
        # Each level has the largest counts and the smallest size below each of its nodes.
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][1]) > FAN:
            most, least = self.levels[-1]
            cuts = np.arange(0, len(least), FAN)
            self.levels.append((np.maximum.reduceat(most, cuts), np.minimum.reduceat(least, cuts)))

    def near(self, one: int) -> np.ndarray:
        """All points whose set may be similar enough to that of point ``one``."""
        own, size = self.points[one], self.sizes[one]
        nodes = np.arange(len(self.levels[-1][1]))
        for most, least in reversed(self.levels):
            nodes = nodes[nodes < len(least)]
            shared = np.minimum(most[nodes], own).sum(1, dtype=np.int64)
            nodes = nodes[(100 + self.percent) * shared >= self.percent * (size + least[nodes])]
            if most is not self.levels[0][0]:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        return self.order[nodes]


def links(tree: CountTree, side: np.ndarray, shared: Callable[[int, np.ndarray], np.ndarray] | None = None
          ) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets connected by similar pairs.

    ``shared`` counts the common shingles of one set and some others; without it, all pairs
    that the tree can't exclude count as similar.  If ``side`` has two values, only sets of
    different sides are compared.
    """
    group, found, sizes = np.arange(len(side)), [], tree.sizes
    two = side.min() != side.max()
    for one in np.flatnonzero(side == side[0]):
        near = tree.near(one)
        near = near[(side[near] != side[one]) if two else (near > one)]
        near = near[group[near] != group[one]]
        if len(near) and shared:
            common = shared(one, near)
            near = near[100 * common >= tree.percent * (sizes[one] + sizes[near] - common)]
        for other in near:
            if group[other] != group[one]:
                found.append((int(one), int(other)))
                group[group == group[other]] = group[one]
    return found


class Sets:
    """Shingle sets whose common shingles can be counted."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        names, self.place = np.unique(hashes, return_inverse=True)
        self.offsets, self.sizes, self.mine = offsets, np.diff(offsets), np.zeros(len(names), bool)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        own, size = self.place[self.offsets[one]:self.offsets[one + 1]], self.sizes[others]
        ends = np.cumsum(size)
        self.mine[own] = True
        found = self.mine[self.place[np.repeat(self.offsets[others] - ends + size, size) + np.arange(ends[-1])]]
        self.mine[own] = False
        return np.add.reduceat(found, ends - size, dtype=np.int64)


def _tiled(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``home``, ``block`` and ``tile`` to the nodes of clusters (node, root).

    A large cluster is cut into tiles, and every two tiles meet in a block.  Blocks that share
    a home are handled one after another.
    """
    members = nodes.join(clusters, "node")
    tiles = (members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("all"))
             .select("root", F.ceil(F.greatest(F.col("n") / TILE_NODES, F.col("all") / TILE_SHINGLES)).alias("tiles")))
    groups = GROUPS_A_PARTITION * int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.xxhash64("root", F.least("tile", "with"), F.greatest("tile", "with"))
    return (members.join(tiles, "root").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
            .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
            .withColumn("block", block).withColumn("home", F.pmod("block", F.lit(groups))).drop("root", "tiles", "with"))


def _blocks(group: pa.Table) -> Iterator[pa.Table]:
    """The blocks of a home, their rows in a fixed order."""
    group = group.sort_by([("block", "ascending"), ("tile", "ascending"), ("node", "ascending")]).combine_chunks()
    block = group["block"].to_numpy()
    edges = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(block) else []
    for start, end in zip(edges, np.append(edges[1:], len(block)).astype(int)):
        if end - start > 1:
            yield group.slice(start, end - start)


def _pairs(found: list[tuple[int, int]]) -> pa.Table:
    return pa.table(list(np.array(found, np.int64).reshape(-1, 2).T), ["a", "b"])


def _possible(nodes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes inside clusters that their points leave possible, enough to connect all such."""

    def compare(group: pa.Table) -> pa.Table:
        found = []
        for rows in _blocks(group):
            points = [np.frombuffer(p.as_py(), np.uint8) for p in rows["point"]]
            node = rows["node"].to_numpy()
            tree = CountTree(points, rows["size"].to_numpy(), percent)
            found += [(node[a], node[b]) for a, b in links(tree, rows["tile"].to_numpy())]
        return _pairs(found)

    rows = _tiled(nodes, clusters).select("home", "block", "tile", "node", "size", "point")
    return rows.groupBy("home").applyInArrow(compare, "a long, b long")


def _similar(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) of nodes inside clusters, enough to connect all such."""

    def compare(group: pa.Table) -> pa.Table:
        found = []
        for rows in _blocks(group):
            hashes, offsets = shingle_sets(rows["text"].combine_chunks(), SIZE)
            # An id that repeats with another text brings rows that are not of this node.
            own = _node(hashes, offsets) == rows["node"].to_numpy()
            if own.sum() > 1:
                size = np.diff(offsets)
                hashes, offsets = hashes[np.repeat(own, size)], np.append(0, np.cumsum(size[own]))
                node, tile = rows["node"].to_numpy()[own], rows["tile"].to_numpy()[own]
                tree = CountTree(group_counts(hashes, offsets), np.diff(offsets), percent)
                found += [(node[a], node[b]) for a, b in links(tree, tile, Sets(hashes, offsets).shared)]
        give_back()
        return _pairs(found)

    placed = _tiled(nodes.drop("point"), clusters)
    rows = docs.join(placed, docs["id"] == placed["first"]).select("home", "block", "tile", "node", "text")
    return rows.groupBy("home").applyInArrow(compare, "a long, b long")


def groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The group of near duplicates that each row of (id, text) belongs to.

    A text's set holds its distinct 5-word shingles, with A-Z lower-cased and words separated
    by ASCII white space; a text of fewer words has its whole sequence as one.  Two texts are
    linked if their sets share at least ``percent`` percent of their union.  Returns id,
    n_shingles and component_id, the smallest id that links lead to.  Null texts and texts
    without words have no shingles and are linked with nothing.  Rows without an id are left
    out; repeated rows stay and are linked by their texts.
    """
    docs = docs.where("id is not null").select(F.col("id").cast("long").alias("id"), "text")
    found = saved(_candidates(docs, percent))
    rows = found.where("id is not null")
    nodes = rows.where("size > 0").groupBy("node").agg(
        F.min("id").alias("first"), F.first("size").alias("size"), F.min("point").alias("point"))
    clusters = components(found.where("id is null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    clusters = components(_possible(nodes, clusters, percent))
    roots = components(_similar(docs, nodes, clusters, percent))
    known = nodes.join(roots, "node", "left").select("node", "first", F.coalesce("root", "node").alias("root"))
    least = known.groupBy("root").agg(F.min("first").alias("component"))
    known = known.join(least, "root").select("node", "component")
    return rows.join(known, "node", "left").select(
        "id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str, text_col: str, percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs``, all columns kept, with the smallest id of each group of near duplicates.

    Rows without an id are in no group and stay.  Rows that repeat a kept id all stay.
    """
    found = groups(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), percent)
    kept = found.where("id = component_id").select("id").distinct()
    kept = kept.unionAll(docs.sparkSession.createDataFrame([(None,)], "id long")).withColumnRenamed("id", "__kept_id")
    return docs.join(kept, docs[id_col].eqNullSafe(kept["__kept_id"]), "left_semi")
