"""Deleting rows of any table with what cascades from them, on small made-up ledgers."""

import pytest

from landledger.operators import checks
from landledger.plans import jobs
from tests.tables import ledger


@pytest.fixture(scope="module")
def sold(spark):
    """Two units of one tower; the first is booked, paid and allocated."""
    return ledger(
        spark, projects=[dict(project_id=1)], towers=[dict(block_id=10, project_id=1)],
        units=[dict(unit_id=100, project_id=1, block_id=10), dict(unit_id=101, project_id=1, block_id=10)],
        buyers=[dict(client_id=7), dict(client_id=8)],
        bookings=[dict(booking_id=5, project_id=1, unit_id=100, client_id=7)],
        agreements=[dict(agreement_id=50, booking_id=5, client_id=7)],
        instalments=[dict(schedule_id=20, booking_id=5), dict(schedule_id=21, booking_id=5)],
        receipts=[dict(payment_id=30, project_id=1, booking_id=5, schedule_id=20),
                  dict(payment_id=31, project_id=1, booking_id=5)],
        allocations=[dict(allocation_id=40, payment_id=30, booking_id=5, schedule_id=20),
                     dict(allocation_id=41, payment_id=31, booking_id=5, schedule_id=21)])


@pytest.mark.parametrize("table, key, outcome, rows", [
    ("receipts", 31, "deleted", {("receipts", 31), ("allocations", 41)}),
    ("instalments", 20, "deleted", {("instalments", 20), ("receipts", 30), ("allocations", 40)}),
    ("instalments", 21, "blocked", {("allocations", 41)}),
    ("bookings", 5, "blocked", {("receipts", 31)}),
    ("towers", 10, "blocked", {("bookings", 5)}),
    ("units", 101, "deleted", {("units", 101)}),
    ("buyers", 7, "blocked", {("bookings", 5), ("agreements", 50)}),
    ("buyers", 8, "deleted", {("buyers", 8)}),
    ("buyers", 9, "deleted", set()),
])
def test_delete_from_any_table(sold, table, key, outcome, rows):
    run = jobs.cascade_delete_run(sold, [key], table)
    assert {tuple(r) for r in run.result.collect()} == {(*row, outcome) for row in rows}
    assert set(run.tables) == ({name for name, _ in rows} if outcome == "deleted" else set())


def test_project_takes_everything_but_buyers(sold):
    run = jobs.cascade_delete_run(sold, [1])
    assert set(run.tables) == set(checks.DELETE_KEYS) - {"buyers"}
    assert not any(rows.count() for rows in run.tables.values())
    assert not checks.cascade_delete(sold, [1]).filter("table_name = 'allocations'").count()
