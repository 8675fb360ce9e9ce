"""Mixing sources to target weights by weighted fair queueing.

The documents of a source stand in a shuffled line. A document's virtual
finish time is the number of its source's words up to its end, divided by the
source's target. All sources reach time 1 together, and the targets add up to
the budget: cutting the globally sorted mix at time 1 cuts it at the budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landledger.llm.tables import pinned, table

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
SLICES = 4096  # parts of a source's line, each ordered by a task of its own


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float,
                   most: float) -> DataFrame:
    """One row for each `line` (a source) with source_size and target.

    Sources by code point, null last, take the weights in turn. A target never
    exceeds `most` times its source; the excess goes to the others by weight.
    With the sources sorted by limit over weight, those that stop come first,
    and the common level of the rest is the largest one on the way."""
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.select(
        "line", "source_size", F.sum("source_size").over(Window.partitionBy()).alias("total"),
        F.element_at(F.array(*map(F.lit, weights)),
                     (F.row_number().over(everything) - 1) % len(weights) + 1).alias("weight"))
    limit = F.col("source_size") * most
    before = Window.orderBy(limit / F.col("weight"), "line").rowsBetween(Window.unboundedPreceding, -1)
    open_weight = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    open_budget = F.col("total") * budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = ranked.withColumn("level", open_budget / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("line", "source_size", F.least(limit, level * F.col("weight")).alias("target"))


def fair_shares(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.5,
                most: float = 2.0, seed: int = 7) -> DataFrame:
    """What the mix takes of each document, in words.

    Returns doc_id, text_key (a hash of its text), size, source_size, target,
    start (words of its source before it), taken and finish (virtual time at
    which its first pass ends).
    The mix passes through a source again when its target exceeds its size; the
    document at the end of the target is taken in part. `budget` is a share of
    all words. The order depends only on the seed and the ids, so reruns agree.

    Null and blank texts have size 0 and are taken 0 times; a null source is a
    source of its own; repeated rows count each; an empty table gives no rows.
    Extra columns are ignored."""
    line = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    place = F.xxhash64("doc_id", F.lit(seed))
    sized = pinned(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), line.alias("line"), word_count(F.col("text")).alias("size"),
        place.alias("place"), F.pmod(place, F.lit(SLICES)).alias("slice")))
    # Rows that are equal in the order below are equal in size as well.
    parts = sized.groupBy("line", "slice").agg(
        F.first("source").alias("source"), F.sum("size").alias("slice_size"))
    targets = source_targets(
        parts.groupBy("line").agg(F.first("source").alias("source"),
                                  F.sum("slice_size").alias("source_size")), weights, budget, most)
    earlier = Window.partitionBy("line").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    offsets = parts.select("line", "slice", (F.sum("slice_size").over(earlier)
                                             - F.col("slice_size")).alias("offset"))
    inside = Window.partitionBy("line", "slice").orderBy("place", "doc_id", "size", "text_key").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = (sized.join(offsets.join(targets, "line"), ["line", "slice"])
              .withColumn("start", F.col("offset") + F.sum("size").over(inside) - F.col("size")))
    quota, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    rest = F.greatest(F.least(quota % whole - F.col("start"), F.col("size")), F.lit(0))
    return placed.select(
        "doc_id", "text_key", "size", "source_size", "target", "start",
        (F.floor(quota / whole) * F.col("size") + rest).cast("long").alias("taken"),
        F.when(F.col("target") > 0, (F.col("start") + F.col("size")) / F.col("target"))
        .otherwise(0.0).alias("finish"))


def mixed_documents(docs: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """The mix itself: the rows of `docs` in the order of virtual finish time.

    A document taken more than once has as many rows, and its last one may end
    early, after the words that were still due. `docs` keeps its columns; n_chars,
    where present, follows the text. Repeated rows, and different texts under
    one doc_id, are documents of their own: each meets its own share."""
    shares = fair_shares(docs) if shares is None else shares
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_key")).alias("copy")
    passes = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    draws = (shares.select("*", copy).where("taken > 0")
             .select("*", F.explode(passes).alias("pass"))
             .select("doc_id", "copy", "size", F.least("size", F.col("taken") - F.col("pass") * F.col("size")).alias("due"),
                     ((F.col("pass") * F.col("source_size") + F.col("start") + F.col("size"))
                      / F.col("target")).alias("finish")))
    held = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row"))
    drawn = held.select("doc_id", copy, "row").join(draws, ["doc_id", "copy"])
    given = F.col("row")["text"]
    cut = F.array_join(F.slice(F.split(given, WORD_END), F.lit(1), F.col("due").cast("int")), "")
    text = F.when(F.col("due") < F.col("size"), cut).otherwise(given)
    written = {"text": text}
    if "n_chars" in docs.columns:
        written["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return drawn.orderBy("finish", "doc_id", "copy").select(
        [written.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, by virtual finish time."""
    return fair_shares(table(spark, folder, "documents")).orderBy("finish", "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "finish")
