"""Stored tables in parts: what a run writes, and what readers see."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from landledger.plans import jobs
from landledger.plans.store import MOST_FOLDERS, Change, Store
from landledger.sources.tables import TABLES, load_ledger

NOW = dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc)


def files(root) -> dict[str, float]:
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
            for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def rows(df) -> list:
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def numbers(spark, tmp_path):
    """Bookings 0 to 99 in ten parts."""
    store = Store(spark, str(tmp_path), part_keys=10)
    store.commit("1", tables={"bookings": spark.range(100).selectExpr("id AS booking_id", "'old' AS remarks", "1.5BD AS total_paid")})
    return store


def test_only_parts_with_other_values_are_written_again(spark, numbers, tmp_path):
    before = files(tmp_path)
    new = spark.createDataFrame([(41, "new", None), (47, None, D("2.5")), (12, "old", D("1.5")), (500, "lost", None)],
                                "booking_id long, remarks string, total_paid decimal(22,1)")
    numbers.commit("2", [Change("bookings", updated=new)])
    after = files(tmp_path)
    assert before.items() <= after.items()
    assert {os.path.basename(os.path.dirname(f)) for f in after.keys() - before.keys()} == {"_part=4"}
    now = {r.booking_id: (r.remarks, r.total_paid) for r in numbers.ledger().bookings.collect()}
    assert len(now) == 100 and now[41] == ("new", D("1.5")) and now[47] == ("old", D("2.5")) and now[12] == ("old", D("1.5"))
    assert numbers.ledger("1").bookings.where("remarks = 'new'").count() == 0


def test_new_rows_are_new_files_until_a_part_has_many(spark, numbers, tmp_path):
    for n in range(MOST_FOLDERS + 2):
        before = files(tmp_path)
        numbers.commit(f"2-{n:02}", [Change("bookings", added=spark.createDataFrame([(95, f"{n}")], "booking_id long, remarks string"))])
        assert before.items() <= files(tmp_path).items() and len(files(tmp_path)) == len(before) + 1
    parts = numbers.manifest()["bookings"].parts
    assert len(parts[9]) == 3 and len(parts[8]) == 1
    assert numbers.ledger().bookings.where("booking_id = 95").count() == MOST_FOLDERS + 3


def test_a_run_that_fails_shows_nothing(spark, numbers):
    units = spark.range(5).selectExpr("id AS unit_id")
    broken = units.selectExpr("unit_id", "if(unit_id = 3, raise_error('stop'), 'Hold') AS status")
    change = Change("bookings", added=spark.createDataFrame([(7, "half")], "booking_id long, remarks string"))
    with pytest.raises(Exception, match="stop"):
        numbers.commit("2", [change], {"towers": units.selectExpr("unit_id AS block_id"), "units": broken})
    assert numbers.versions() == ["1"] and numbers.ledger().bookings.count() == 100
    numbers.commit("2", [change])
    numbers.commit("2", [change])  # the same run once more
    assert numbers.ledger().bookings.count() == 101
    with pytest.raises(ValueError):
        numbers.commit("0", [change])


def test_posting_one_receipt_writes_little(spark, data_dir, tmp_path):
    db = load_ledger(spark, os.path.join(data_dir, "sf0.001"))
    store = Store(spark, str(tmp_path), part_keys=50)
    store.commit("000", tables={name: db.once(name) for name in TABLES})
    jobs.commit_run(store, "001", jobs.incremental_posting_run(store.ledger(), NOW))
    stored = store.ledger()
    assert jobs.incremental_posting_run(stored, NOW).result.count() == 0
    # A made-up receipt for a booking that still owes money.
    owing = stored.instalments.where("status = 'Pending' AND due_amount > 10").orderBy("schedule_id").first()
    late = stored.allocations.agg(F.max("created_at")).first()[0] + dt.timedelta(days=1)
    receipt = (stored.receipts.where("schedule_id IS NULL AND amount > 0").limit(1)
               .withColumns({"payment_id": F.lit(10**6).cast("long"), "booking_id": F.lit(owing.booking_id).cast("long"),
                             "receipt_no": F.lit("R-NEW"), "amount": F.lit(5).cast("decimal(12,2)"), "created_at": F.lit(late)}))
    before = files(tmp_path)
    store.commit("002", [Change("receipts", added=receipt)])
    jobs.commit_run(store, "003", run := jobs.incremental_posting_run(store.ledger(), NOW))
    assert [r.allocated_amount for r in run.result.collect()] == [D(5)]
    new = files(tmp_path).keys() - before.keys()
    assert before.items() <= files(tmp_path).items() and len(new) <= 6 < len(before) / 20
    after = store.ledger()
    assert after.allocations.count() == stored.allocations.count() + 1
    assert after.receipts.count() == stored.receipts.count() + 1
    assert rows(after.buyers) == rows(db.buyers)
