"""The trie of conversation prefixes against a plain one, on made-up conversations."""

import hashlib
from collections import defaultdict

import numpy as np

from landledger.llm.prefixes import STRETCH_BITS, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def plain(rows: list[tuple], everyone: set[int]) -> dict[tuple[int, int], tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv in sorted(everyone | {*turns} - {None}):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {(members[n][0], len(n)): (
        members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
        hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def found(trie) -> dict[tuple[int, int], tuple]:
    return {(r[0], r[1]): tuple(r[2:]) for r in trie.collect()}


def test_trie_matches_a_plain_one(spark):
    draw = np.random.default_rng(3)
    rows = []
    for conv in range(150):
        for turn in range(draw.integers(0, 6)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", " ".join(["go"] * draw.integers(1, 4)), 9))
    rows += [(200, None, None, None, 9), (200, 3, "user", "", 9), (201, 1, None, "x y", 9), (201, 1, None, "x y", 9),
             (None, 1, "user", "nobody's", 9), (-5, 0, "user", "go", 9), (202, 0, "user", "long " * 50_000, 9)]
    rows = [rows[i] for i in draw.permutation(len(rows))]
    everyone = {*range(150), 300}
    trie = prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in everyone], "conv_id long"))
    assert found(trie) == plain(rows, everyone)


def test_many_copies_and_no_conversation(spark):
    size = 3 << STRETCH_BITS
    copies = spark.range(size).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'a b' AS text")
    wanted = hashlib.sha256(",".join(map(str, range(size))).encode()).hexdigest()
    nothing = hashlib.sha256().hexdigest()
    assert found(prefix_trie(copies)) == {(0, 0): (None, size, 1, 1, 2 * size - 2, nothing),
                                          (0, 1): (0, size, 0, 1, 2 * size - 2, wanted)}
    assert not prefix_trie(copies.limit(0)).count()
