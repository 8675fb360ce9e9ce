"""Dropping common lines against a plain version, on small made-up rows."""

import os
from collections import defaultdict

import duckdb
import pytest

from landledger.llm import lines

LETTERS = str.maketrans(lines.ascii_uppercase, lines.ascii_lowercase)
NOTICE = "All rights reserved"  # made up
TEXTS = {
    1: f"one own line here\n{NOTICE}\nshort", 2: f"\t{NOTICE.upper()} \r\nshort\nsecond own line", 3: None, 4: "",
    5: "\n\n", 6: NOTICE, 7: "repeated inside\nrepeated inside", 8: f"  {NOTICE}\x0b" + "\nx" * 5000,
    9: "ÉCOLE FERMÉE", 10: "école fermée", 11: "École fermée", 12: "ÉCOLE fermÉe", 13: "123456789\n1234567890",
    14: "123456789\n1234567890",
}


def plain(texts: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    def key(line: str) -> str:
        return line.strip(lines.BLANKS).translate(LETTERS)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {}
    for i, text in texts.items():
        given = (text or "").split("\n")
        kept = [x for x in given if len(key(x)) < 10 or min(holders[key(x)]) == i]
        found[i] = "\n".join(kept), len(given), len(given) - len(kept)
    return found


def test_common_lines_stay_in_the_first_document(spark):
    rows = [(i, text, "mine", 0) for i, text in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines string, version int")
    found = lines.without_common_lines(docs).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == plain(TEXTS)
    assert not lines.without_common_lines(docs.limit(0)).count()


def test_more_documents_may_be_asked_for(spark):
    docs = spark.createDataFrame([(i, NOTICE + ("\nonly in two of them" if i < 2 else "")) for i in range(3)],
                                 "doc_id long, text string")
    kept = {r.doc_id: r.text for r in lines.without_common_lines(docs, min_docs=3).collect()}
    assert kept == {0: f"{NOTICE}\nonly in two of them", 1: "only in two of them", 2: ""}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "the same long line"), (1, "the same long line"), (1, "other\nthe same long line"),
            (None, "the same long line"), (2, "new\nthe same long line"), (2, "the same long line")]
    found = lines.without_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in found)) == [
        (0, "the same long line"), (1, "other\nthe same long line"), (1, "the same long line"),
        (1, "the same long line"), (2, ""), (2, "new")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_documents_match_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        wanted = db.execute(lines.DOCUMENTS_WITHOUT_COMMON_LINES_SQL).fetchall()
    assert sorted(map(tuple, lines.documents_without_common_lines(spark, folder).collect())) == sorted(wanted)
