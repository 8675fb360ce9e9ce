"""Dropping lines that many documents share, such as menus, notices and footers.

Lines are compared by a key that ignores blanks at both ends and the case of A
to Z. Texts are split into lines, the keys are hashed, and the documents of
every hash are counted; lines of keys with too many documents go, and the
others are put together again in their old order. Only hashes and positions
are shuffled by key, so a line that stands everywhere costs no more than any
other."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.tables import pinned, table

BLANKS = " \t\n\v\f\r"


def folded(text: Column) -> Column:
    """`text` with A to Z in lower case and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)  # `lower` is several times faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def without_common_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """doc_id, text, n_lines (as given) and n_dropped of every row of `docs`.

    A key of at least `min_chars` code points that stands in at least
    `min_docs` documents keeps its lines in the document with the smallest
    doc_id only. Shorter keys, blank lines among them, always stay.

    A null text counts as empty, and an empty text is one empty line. Rows that
    repeat a doc_id belong to one document: each comes back, and the lines of
    one are never common because of the other. A row without doc_id is
    returned as it is and counts for no key. Columns other than doc_id and text
    are ignored; an empty table gives no rows."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows of one doc_id can differ in text, so positions hold for a version.
    split = texts.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    found = (split.where("doc_id is not null")
             .select("doc_id", "version", F.posexplode("lines").alias("at", "line"))
             .select("doc_id", "version", "at", F.btrim("line", F.lit(BLANKS)).alias("line"))
             .where(F.length("line") >= min_chars)
             .select("doc_id", "version", "at", folded(F.col("line")).alias("key")))
    # Two hashes of 64 bits: one alone would meet by chance among many billions of lines.
    keys = pinned(found.select("doc_id", "version", "at", F.xxhash64("key").alias("one"),
                               F.xxhash64(F.lit(1), "key").alias("two")))
    common = pinned(keys.groupBy("one", "two").agg(F.count_distinct("doc_id").alias("n_docs"),
                                                   F.min("doc_id").alias("keeper"))
                    .where(F.col("n_docs") >= min_docs).select("one", "two", "keeper"))
    drops = (keys.join(common, ["one", "two"]).where("doc_id <> keeper")
             .groupBy("doc_id", "version").agg(F.collect_set("at").alias("drops")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops")
    rest = F.transform(kept, lambda at: F.get("lines", at))
    return split.join(drops, ["doc_id", "version"], "left").select(
        "doc_id", F.array_join(F.when(F.col("drops").isNull(), F.col("lines")).otherwise(rest), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a digest of the lines that stay."""
    return without_common_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# The same result with whole keys in place of hashes.
DOCUMENTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, min(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), marked AS (
    SELECT k.*, coalesce(k.doc_id <> c.keeper, false) AS drops FROM keyed k LEFT JOIN common c USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (drops) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT drops), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
