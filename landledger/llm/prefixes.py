"""A trie of conversation prefixes: what many conversations begin with.

Conversations that share their first turns can share the work on them. Every
distinct sequence of first turns is a node. Identical conversations collapse
into one weighted sequence; sequences that are proper prefixes of others are
taken out by an anti-join, which leaves the leaves; then every sequence adds
its weight to each of its prefixes.

Nodes are known by two 64-bit hashes, so texts are read once and never shuffled."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.mixing import word_count
from landledger.llm.tables import pinned

NODE = ["one", "two"]  # the hashes
PARENT = ["parent_one", "parent_two"]
STRETCH_BITS = 12  # ids that differ only in these bits are joined to one string before hashing


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and path: all prefixes of a conversation, from the root (depth 0) on.

    A step of the path has depth, one, two, parent_one, parent_two, before (words ahead
    of its last turn) and words (in its last turn)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                          F.xxhash64(F.lit(1), role, text).alias("b"), word_count(text).alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A prefix is the set of its turns with their places, so sums of hashes can stand for it.
    placed = hashed.withColumn("depth", F.row_number().over(in_order)).withColumns(
        {c: F.xxhash64(F.lit(c), "depth", "a", "b").cast("decimal(20,0)") for c in ("x", "y")})

    def so_far(value: str) -> Column:
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    def prefix(depth: Column, x: Column, y: Column, names: list[str]) -> list[Column]:
        parts = [depth, x.cast("decimal(38,0)"), y.cast("decimal(38,0)")]
        return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in enumerate(names)]

    depth, none = F.col("depth"), F.lit(0)
    summed = placed.select("conv_id", "depth", "x", "y", "words", so_far("x").alias("old_x"),
                           so_far("y").alias("old_y"), so_far("words").alias("before"))
    steps = summed.select("conv_id", F.struct(
        "depth", *prefix(depth, F.col("old_x") + F.col("x"), F.col("old_y") + F.col("y"), NODE),
        *prefix(depth - 1, F.col("old_x"), F.col("old_y"), PARENT), "before", "words").alias("step"))
    nothing = F.lit(0).cast("long")
    root = F.struct(none.alias("depth"), *prefix(none, none, none, NODE), *(F.lit(None).cast("long").alias(c) for c in PARENT),
                    nothing.alias("before"), nothing.alias("words"))
    roots = conversations.select("conv_id").distinct().select("conv_id", root.alias("step"))
    return roots.unionByName(steps).groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("path"))


def id_digests(ends: DataFrame) -> DataFrame:
    """For each node of `ends` (one, two, conv_id), ends_sha256: the digest of its ids.

    It is the SHA-256 of the decimal ids, ascending and joined by commas. Neighbouring ids are
    joined first, and these stretches pass through the hash one by one: the ids of a node
    that very many conversations share never stand in memory together."""
    stretches = (ends.groupBy(*NODE, F.shiftright("conv_id", STRETCH_BITS).alias("stretch"))
                 .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
                 .repartition(*NODE).sortWithinPartitions(*NODE, "stretch"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"one": [node[0]], "two": [node[1]], "ends_sha256": [digest.hexdigest()]})

        for batch in batches:
            for one, two, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if node == (one, two):
                    digest.update(b",")
                else:
                    if node:
                        yield done()
                    node, digest = (one, two), hashlib.sha256()
                digest.update(ids.encode())
        if node:
            yield done()

    return stretches.mapInArrow(digests, "one long, two long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (root) included.

    `turns` has conv_id, turn, role and text; `conversations` (conv_id) adds those without
    turns. The members of a node are the conversations that begin with it. Columns:

    - conv_id: smallest member; together with depth it names the node
    - depth: number of turns
    - parent_conv_id: the parent's conv_id, null for the root
    - n_convs: members
    - n_children
    - n_leaves: nodes without children from here on, itself included
    - saved_tokens: words that are read once instead of once a member, from here on
    - ends_sha256: digest of the members without further turns (see `id_digests`)

    Turns are ordered by turn (null first), ties by role and content; repeated rows are turns
    of their own. Null roles and texts count as empty. Rows without conv_id and other columns
    are ignored. Without conversations there is no node. One conversation must fit into a
    task's memory, at some 100 bytes a turn whatever its length."""
    turns = turns.where("conv_id is not null")
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    paths = pinned(conversation_paths(turns, everyone).withColumn("end", F.element_at("path", -1))
                   .select("conv_id", "path", "end.one", "end.two"))
    sequences = pinned(paths.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("first"),
                                                F.first("path").alias("path")))
    inner = sequences.select(F.explode("path").alias("step")).select("step.parent_one", "step.parent_two").distinct()
    leaves = sequences.join(inner, (F.col("one") == F.col("parent_one")) & (F.col("two") == F.col("parent_two")),
                            "left_anti").select(*NODE, F.lit(1).alias("leaf"))

    # The words of a node are read once, for the sequence with its smallest member. On the path of
    # that sequence these are all nodes from some depth on, as fewer members reach deeper ones.
    owned = (sequences.select("first", F.explode("path").alias("step"))
             .groupBy("step.one", "step.two").agg(F.min("first").alias("first"), F.min("step.before").alias("before"))
             .groupBy("first").agg(F.min("before").alias("own_from")))
    end = F.element_at("path", -1)
    steps = (sequences.join(leaves, NODE, "left").join(owned, "first", "left")
             .select("weight", "first", "leaf", "own_from", (end["before"] + end["words"]).alias("total"),
                     F.explode("path").alias("step")).select("*", "step.*"))
    once = F.col("total") - F.greatest("before", F.coalesce("own_from", "total"))
    nodes = pinned(steps.groupBy(*NODE, *PARENT, "depth").agg(
        F.min("first").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * (F.col("total") - F.col("before")) - once).alias("saved_tokens")))

    parents = nodes.select(F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = (nodes.where("depth > 0").groupBy(*PARENT).agg(F.count("*").alias("n_children"))
                .withColumnsRenamed(dict(zip(PARENT, NODE))))
    return (nodes.join(parents, PARENT, "left").join(children, NODE, "left")
            .join(id_digests(paths.select(*NODE, "conv_id")), NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
