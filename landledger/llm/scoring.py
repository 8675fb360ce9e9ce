"""Language-model scoring: how likely each text is, word by word.

The model looks at each word after the two before it. Counts of word triples are
smoothed with those of pairs, and these with single words, each by a Dirichlet
prior: P(w | u v) = (c(u v w) + a * P(w | v)) / (c(u v) + a), and so on down to
P(w) = (c + k * spelling(w)) / (N + k), with c of N training tokens, and k the
number of words seen once. Spelling is a
byte n-gram trie learned from the distinct training words. All words that
training lacks are one event, as in the base score: it has what the prior
leaves after the known words, by their spelling, took their part.

Word pairs and triples stand in a trie in compact levels with quantised probabilities,
which is cut into shards by the pairs. Counts and shards never leave Spark's tasks whole.
Documents are dealt into blocks; each block asks for its distinct words and n-grams once,
by their hashes. Only the distinct training words are a table of strings."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.grams import (EDGE, SHARES, SIZES, block_counts, grams_of, long, prior, quantised, ranked,
                                   shard_counts, stream, word_keys)
from landledger.llm.langid import remainder
from landledger.llm.spelling import ORDER, build, log_chance, mapped, packed, windows
from landledger.llm.tables import pinned, table
from landledger.llm.words import words

BLOCK_BYTES = 4 << 20  # text that is scored together, about; a longer text is scored whole
COMMON = 8  # shards that a word would fill alone before what follows it is dealt over many
LOWER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
WORD = re.compile("[^\x20\x09-\x0D]+")
PIECES = r"[\x20\x09-\x0D]+"
END = ""  # the token after the last word


def tokens(text: str | None) -> list[str]:
    """The words of a text, A to Z lower-cased, and the end token."""
    return [*WORD.findall((text or "").translate(LOWER)), END]


def _spellings(texts: pa.Table) -> list[str]:
    """The distinct tokens of some texts."""
    return list({word for text in texts["text"].to_pylist() for word in tokens(text)})


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, _ = windows(batch["word"].to_pylist())
        for size in range(1, ORDER + 1):
            # A window with a shorter context counts for the sizes it has.
            own = grams[(grams >> 8 * (size - 1)) & 255 > 0] & ((1 << 8 * size) - 1)
            found, many = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size)), pa.array(found), pa.array(many)],
                                             ["size", "gram", "many"])


def _closed(grams: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams whose beginnings are n-grams too; beginnings that end no window count 1."""
    for size in range(ORDER, 1, -1):
        lacking = np.setdiff1d(grams[sizes == size] >> 8, grams[sizes == size - 1])
        grams = np.concatenate([grams, lacking])
        sizes = np.concatenate([sizes, np.full(len(lacking), size - 1)])
        counts = np.concatenate([counts, np.ones(len(lacking), np.int64)])
    return grams, sizes, counts


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each document.

    `docs` has doc_id, text and learns: whether the model may read it. Scores
    are log10 probabilities of the whole text; base_score is that of single
    words with half a count added to each. Null counts as empty: one end token.
    Without training rows every token is new. doc_id need not be unique."""
    written = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = written // BLOCK_BYTES + 1
    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "learns",
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block"))
    lower = F.translate("text", "".join(map(chr, LOWER)), "".join(LOWER.values()))
    known = pinned(dealt.where("learns").select(
        F.explode(F.concat(F.split(lower, PIECES), F.array(F.lit(END)))).alias("word"))
        .groupBy("word").agg(F.count("*").alias("many")))
    grams = (known.mapInArrow(_grams, "size long, gram long, many long")
             .groupBy("size", "gram").agg(F.sum("many").alias("many")).toArrow())
    levels, root = build(*_closed(*(grams[c].to_numpy() for c in ("gram", "size", "many"))))
    body, places = packed(levels)
    shared = docs.sparkSession.sparkContext.broadcast((body, repr(places), root))

    def spelled(found: list[str]) -> np.ndarray:
        grams, owner = windows(found)
        different, place = np.unique(grams, return_inverse=True)
        rows = np.stack([(different >> 8 * k) & 255 for k in range(ORDER - 1, -1, -1)], 1)
        chance = log_chance(mapped(*shared.value[:2]), shared.value[2], rows)
        return np.exp(np.bincount(owner, chance[place], len(found)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([spelled(batch["word"].to_pylist()).sum()])], ["spelling"])

    taken = known.mapInArrow(summed, "spelling double").agg(F.coalesce(F.sum("spelling"), F.lit(0.0))).first()[0]
    unknown = max(1 - taken, 1e-3)

    shards = -(-count // 2)
    often = known.where(F.col("many") * shards > COMMON * (known.agg(F.sum("many")).first()[0] or 0))
    often = words(pa.array([r["word"] for r in often.select("word").collect()], pa.string()))
    common = np.append(often.hashes, EDGE)
    sent = dealt.groupBy("block").applyInArrow(
        lambda texts: block_counts(texts, shards, common),
        "block long, shard long, grams binary, below binary, counts binary")
    totals = pinned(sent.withColumn("shards", F.lit(shards)).groupBy("shard").applyInArrow(
        shard_counts, "block long, shard long, totals binary, spread array<double>"))
    single, longer = _spread(totals.where("shard < 0")), _spread(totals.where("shard >= 0"))
    after_word = prior(longer[0], single[2:2 + SIZES], single[2 + SIZES:])
    after_pair = prior(longer[1], longer[2:2 + SIZES], longer[2 + SIZES:])
    new_words, size = max(int(single[0]), 1), int(single[2 + SIZES:].sum())
    floor = size + 0.5 * (single[2:2 + SIZES].sum() + 1)

    def scored(texts: pa.Table, found: pa.Table) -> pa.Table:
        line, counts = stream(texts)
        parts = {row["shard"]: row["totals"] for row in found.to_pylist()}
        grams = np.concatenate([long(parts[k]) for k in sorted(parts) if k >= 0])
        many = np.concatenate([long(parts[k]) for k in sorted(parts, reverse=True) if k < 0])
        different, place = ranked(word_keys(line))
        spellings = _spellings(texts)
        hashed = words(pa.array(spellings, pa.string()))
        names = np.full(len(spellings), EDGE)
        names[np.diff(hashed.bounds) > 0] = hashed.hashes
        share = np.full(len(many), unknown)
        at = np.searchsorted(different, word_keys(names))
        old = np.flatnonzero(many[at] > 0)
        if len(old):
            share[at[old]] = spelled([spellings[k] for k in old])
        seen, base = many[place], np.log10((many + 0.5) / floor)[place]
        model = ((many + new_words * share) / (size + new_words))[place]
        asked = grams_of(line, common)
        pair, triple = asked.ordered(grams, shards)
        third = asked.third
        # Rounded like the pairs, a word is never rarer than a pair that it begins.
        chance = (pair + after_word * model[1:]) / (SHARES[quantised(seen[:-1])] + after_word)
        chance[third] = (triple + after_pair * chance[third]) / (pair[third - 1] + after_pair)
        owner = np.repeat(np.arange(len(counts)), counts + 1)
        total = [np.bincount(owner, x, len(counts)) for x in (seen[1:] > 0, base[1:], np.log10(chance))]
        return pa.table({"doc_id": texts["doc_id"], "n_tokens": counts + 1, "n_known": total[0].astype(np.int64),
                         "train_tokens": np.full(len(counts), size, np.int64), "base_score": total[1], "score": total[2]})

    return dealt.select("block", "doc_id", "text").groupBy("block").cogroup(
        totals.select("block", "shard", "totals").groupBy("block")).applyInArrow(
        scored, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _spread(totals: DataFrame) -> np.ndarray:
    """The sums that `shard_counts` adds to the first row of each shard."""
    spread = np.zeros(2 + 2 * SIZES)
    for r in totals.select(F.posexplode("spread")).groupBy("pos").agg(F.sum("col").alias("sum")).collect():
        spread[r["pos"]] = r["sum"]
    return spread


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents").withColumn("learns", remainder(5) != 1)
    scores = score_texts(docs)
    return scores.select("doc_id", (remainder(5) == 1).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
