"""Document fingerprints: MinHash signatures over five-word shingles.

Each of 128 universal hash functions keeps the smallest value over a text's
shingles. Two texts agree in each with a probability equal to the Jaccard
similarity of their shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.words import distinct, lists, shingles, slices, words

HASHES = 128
BANDS = 16  # of 8 values each: similarity 0.8 shares one with 95 percent or more
WIDTH = 5
EMPTY = 0xFFFF  # signature value of a text without words


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of HASHES values for each text.

    Of each smallest 32-bit value the last 16 bits are kept: values that differ
    agree there by chance in one of 65,536 cases."""
    found = shingles(words(texts, lower=True), WIDTH)
    factors = np.random.default_rng(5).integers(1, 1 << 63, (HASHES, 2), dtype=np.uint64)
    out = np.full((len(texts), HASHES), EMPTY, np.uint16)
    filled = np.diff(found.bounds) > 0
    if filled.any():
        for k, (a, b) in enumerate(factors):
            values = (found.hashes * (a | np.uint64(1)) + b) >> np.uint64(32)
            out[filled, k] = np.minimum.reduceat(values, found.bounds[:-1][filled]).astype(np.uint16)
    return out


def with_signatures(docs: DataFrame, text: str = "text", name: str = "signature") -> DataFrame:
    """`docs` with the signature (binary) of the column `text` in place of the text."""
    others = [f for f in docs.schema.fields if f.name not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                rows = pa.array([row.tobytes() for row in signatures(part[text])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in others), rows],
                                                 [*(f.name for f in others), name])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    columns = [*(f.name for f in others), text]
    return docs.select(columns).mapInArrow(run, f"{kinds}, {name} binary")


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal values of signatures: estimates the Jaccard similarity."""
    return (one == other).mean(axis=-1)


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = distinct(shingles(words(part["text"], lower=True), WIDTH))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists(*found)], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents beside the first one of a band they share: doc_id, first_id, jaccard.

    Documents that agree in a whole band of signature values are compared with
    the smallest doc_id of that band on their true shingle sets; rows below
    `least` are left out. So a group of n copies gives n - 1 rows, not all
    pairs. Texts without words match nothing; null counts as empty."""
    signed = with_signatures(docs.select("doc_id", "text"))
    step = HASHES // BANDS * 2
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.struct(
        k.alias("band"), F.substring("signature", k * step + 1, F.lit(step)).alias("part")))
    empty = np.full(HASHES, EMPTY, np.uint16).tobytes()
    keys = signed.where(F.col("signature") != F.lit(empty)).select("doc_id", F.explode(bands).alias("key"))
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    pairs = (keys.join(firsts.where("first_id < last_id"), "key").where("doc_id > first_id")
             .select("doc_id", "first_id").distinct())
    sets = _shingle_sets(docs)
    both = (pairs.join(sets, "doc_id")
            .join(sets.select(F.col("doc_id").alias("first_id"), F.col("shingles").alias("first_set")), "first_id"))
    common = F.size(F.array_intersect("shingles", "first_set"))
    jaccard = common / (F.size("shingles") + F.size("first_set") - common)
    return both.select("doc_id", "first_id", jaccard.alias("jaccard")).where(F.col("jaccard") >= least)
