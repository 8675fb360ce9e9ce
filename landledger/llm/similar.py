"""N-gram Jaccard join: groups of documents whose sets of word shingles nearly agree.

Every set is also a point: its shingles are hashed into 32 groups and counted.
The overlap of two sets is at most the sum of the smaller counts of each
group, and the overlap with any set of a tree node at most the sum of the
smaller of count and node maximum. So an R-tree over the points finds all
pairs that can be similar enough, and only those are compared shingle by shingle.

Documents meet in a tree only if they share a shingle of their prefixes: in any
fixed order of all shingles, two sets that overlap enough share one among the first few."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.components import components
from landledger.llm.marks import flagged, flags_of, slot
from landledger.llm.tables import pinned, table, unpinned
from landledger.llm.words import Words, distinct, lists, mixed, shingles, slices, sums, words

GROUPS = 128
FINE_GROUPS = 512  # for the last test before two sets are compared
LEAF = 32  # points in one tree node
COMMON_SAMPLE = 20_000  # documents that show which shingles are common
BLOCK = 2_000  # documents of one shingle in one tree
ROWS = 1_000  # that Python reads at once: each has a text or counts of some kilobytes
KNOWN_KEYS = 32  # shingles of a document that tell whether a pair was shown before


def counted(sets: Words, groups: int) -> pa.Array:
    """For each set, how many of its hashes fall in each group, as packed 32-bit counts."""
    group = (sets.hashes >> np.uint64(7)) % np.uint64(groups)
    many = len(sets.bounds) - 1
    counts = np.bincount(sets.owners() * groups + group.astype(np.int64), minlength=many * groups)
    return pa.array([row.tobytes() for row in counts.reshape(many, groups).astype(np.uint32)], pa.binary())


def unpacked(points: pa.ChunkedArray | pa.Array, groups: int) -> np.ndarray:
    """The counts that `counted` packed, one row for each set."""
    return np.frombuffer(b"".join(points.to_pylist()), np.uint32).reshape(-1, groups)


def shingle_sets(docs: DataFrame, width: int, flags: Broadcast | None = None) -> DataFrame:
    """doc_id, n (set size), point (fine counts) and the distinct shingles, as 64-bit hashes.

    With `flags` only documents whose slot is set are read: a step of its own for that
    would need as many Python processes again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if flags is not None:
                batch = batch.filter(pa.array(flagged(flags.value, batch["slot"].to_numpy())))
            for part in slices(batch):
                found = distinct(shingles(words(part["text"], lower=True), width))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(found.bounds)), counted(found, FINE_GROUPS), lists(*found)],
                    ["doc_id", "n", "point", "shingles"])

    return docs.select("doc_id", "text", slot(F.col("doc_id")).alias("slot")).mapInArrow(
        run, "doc_id long, n long, point binary, shingles array<long>")


def common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles of at least 10 documents in a sample of about COMMON_SAMPLE.

    They go last in the order of prefixes. Any order finds every pair; this one
    keeps passages that many documents share out of most prefixes."""
    share = COMMON_SAMPLE / max(docs.count(), 1)
    part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = shingle_sets(part, width).select(F.explode("shingles").alias("s")).groupBy("s").count()
    rows = counts.where("count >= 10").orderBy(F.desc("count"), "s").limit(200_000).select("s").toArrow()
    return np.sort(rows["s"].to_numpy().view(np.uint64))


def described(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n (set size), one and two (hashes of the set), point and prefix."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = distinct(shingles(words(part["text"], lower=True), width))
                n, owners = np.diff(found.bounds), found.owners()
                hashes = found.hashes
                late = np.isin(hashes, common.value)
                order = np.lexsort((hashes, late, owners))
                need = -(-n * percent // 100)
                place = np.arange(len(order)) - np.repeat(found.bounds[:-1], n)
                kept = place <= np.repeat(n - need, n)
                bounds = np.concatenate([[0], np.cumsum(np.minimum(n - need + 1, n))])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), pa.array(sums(hashes, found.bounds).view(np.int64)),
                     pa.array(sums(mixed(hashes), found.bounds).view(np.int64)),
                     counted(found, GROUPS),
                     lists(hashes[order][kept], bounds)], ["doc_id", "n", "one", "two", "point", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, one long, two long, point binary, prefix array<long>")


def reaching(points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows, each once, whose overlap can reach `percent` of their union."""
    order = np.lexsort((*points.T[:4], sizes))
    points, sizes = points[order].astype(np.int32), sizes[order]
    leaves = np.arange(0, len(points), LEAF)
    top = np.maximum.reduceat(points, leaves)  # the far corner of each node's box
    least = sizes[leaves]
    for k, first in enumerate(leaves):
        own, own_size = points[first:first + LEAF], sizes[first:first + LEAF]
        # The overlap must be percent / (100 + percent) of both sizes together.
        room = np.minimum(own.max(0), top[k:]).sum(1) * (100 + percent)
        open_nodes = np.flatnonzero(room >= percent * (own_size[0] + least[k:])) + k
        for node in open_nodes:
            begin = leaves[node]
            other, other_size = points[begin:begin + LEAF], sizes[begin:begin + LEAF]
            overlap = np.minimum(own[:, None], other[None]).sum(2) * (100 + percent)
            a, b = np.nonzero(overlap >= percent * (own_size[:, None] + other_size[None]))
            a, b = a + first, b + begin
            yield order[a[a < b]], order[b[a < b]]


def compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The `pairs` (a, b) whose true sets are similar enough, as a written table.

    Fine counts rule out most pairs, so that few whole sets are copied to their partners."""
    pairs = pinned(pairs, ROWS)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    flags = flags_of(nodes, "doc_id")

    sets = pinned(shingle_sets(docs, width, flags), ROWS)
    close = pinned(_possible(pairs, sets.select("doc_id", "n", "point"), percent, FINE_GROUPS), ROWS)
    both = (close.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    found = pinned(both.where(common * 100 >= (F.size("x") + F.size("y") - common) * percent).select("a", "b"))
    for step in (pairs, sets, close):
        unpinned(step)
    return found


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of each document.

    Documents link when their sets of `width`-word shingles share at least
    `percent` of their union; letters A to Z count as a to z. A text with fewer
    words is one shingle; null, empty and blank texts have none and link with nothing.
    Rows with equal doc_id should not occur. Extra columns are ignored.

    Equal sets are first reduced to one document. Then each document is
    compared with the first of every shared prefix shingle, which joins most
    groups of copies without looking at all their pairs. Where the documents
    of a shingle are still in several groups, trees find the pairs between groups."""
    docs = docs.select("doc_id", "text")
    every = pinned(described(docs, width, percent), ROWS)
    leaders = every.where("n > 0").groupBy("n", "one", "two").agg(F.min("doc_id").alias("leader"))
    single = every.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi")
    keys = single.select("doc_id", F.explode("prefix").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("many"))
    met = pinned(keys.join(shared.where("many > 1").select("key", "first"), "key"))

    points = single.select("doc_id", "n", "point")
    links = compared(_possible(met.where("doc_id > first").select(
        F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct(), points, percent, GROUPS), docs, width, percent)
    grouped = components(links)
    placed = met.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    # Keys with the same documents show the same pairs: one of them is enough.
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("many"), F.bit_xor(F.xxhash64("doc_id")).alias("one"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("two"))
             .where("low < high").groupBy("many", "one", "two").agg(F.min("key").alias("key")))
    rest = compared(_between(placed.join(split.select("key", "many"), "key").join(points, "doc_id"), percent)
                    .distinct(), docs, width, percent)
    unpinned(met)
    final = components(links.unionByName(rest))
    return (every.select("doc_id", "n", "one", "two").join(leaders, ["n", "one", "two"], "left")
            .join(final.withColumnRenamed("node", "leader"), "leader", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component", "leader", "doc_id").alias("component_id")))


def _possible(pairs: DataFrame, points: DataFrame, percent: int, groups: int) -> DataFrame:
    """The pairs whose points allow enough overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            overlap = np.minimum(unpacked(rows["x"], groups), unpacked(rows["y"], groups)).sum(1, dtype=np.int64) * (100 + percent)
            kept = overlap >= percent * (rows["n"].to_numpy() + rows["m"].to_numpy())
            yield rows.select(["a", "b"]).filter(pa.array(kept))

    both = (pairs.join(points.select(F.col("doc_id").alias("a"), "n", F.col("point").alias("x")), "a")
            .join(points.select(F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("point").alias("y")), "b"))
    return both.select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a long, b long")


def _between(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of one key but different components that the trees let through.

    A key with more than BLOCK documents is dealt into blocks, and each pair
    of blocks is a tree of its own, so no task holds a whole common key. A pair with a
    smaller key in common, among the first of each document, was shown there."""
    first_keys = F.slice(F.sort_array(F.collect_set("key")), 1, KNOWN_KEYS)
    placed = placed.join(placed.groupBy("doc_id").agg(first_keys.alias("keys")), "doc_id")
    blocks = F.ceil(F.col("many") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = placed.withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "doc_id", "component", "n", "point", "keys")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _trees(batches):
            ids, component = rows["doc_id"].to_numpy(), rows["component"].to_numpy()
            key, held = rows["key"][0].as_py(), rows["keys"].combine_chunks()
            many = held.value_lengths().to_numpy()
            owner, flat = np.repeat(np.arange(len(ids)), many), held.flatten().to_numpy()
            earlier = np.full((len(ids), KNOWN_KEYS), key)
            earlier[owner, np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)] = np.minimum(flat, key)
            for a, b in reaching(unpacked(rows["point"], GROUPS), rows["n"].to_numpy(), percent):
                apart = component[a] != component[b]
                a, b = a[apart], b[apart]
                x, y = earlier[a], earlier[b]
                apart = ~((x[:, :, None] == y[:, None]) & (x < key)[:, :, None]).any((1, 2))
                a, b = ids[a[apart]], ids[b[apart]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    tree = ["key", "low", "high"]
    return dealt.repartition(*tree).sortWithinPartitions(*tree).mapInArrow(run, "a long, b long")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (key, low, high), which follow each other."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        marks = np.stack([rows[c].to_numpy() for c in ("key", "low", "high")], 1)
        edges = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1), len(rows)]
        for first, end in zip(edges[:-2], edges[1:-1]):
            if end - first > 1:
                yield rows.slice(first, end - first)
        held = rows.slice(edges[-2]) if len(rows) else None
    if held is not None and len(held) > 1:
        yield held


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similar_groups(table(spark, folder, "documents"), width=4, percent=85)
