"""The replay of booking lifecycles against a loop over events, on made-up histories."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from landledger.functions import running
from landledger.operators import ledger as rules
from tests.tables import ledger

START = dt.datetime(2026, 1, 1)


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=int(n))


def history(seed: int) -> dict[str, list[dict]]:
    """Bookings with receipts, refunds and staff events in any order, entered late or never dated."""
    draw = np.random.default_rng(seed)
    rows = {name: [] for name in ("bookings", "receipts", "agreements", "status_events")}
    payment = 0
    for b in range(1, 61):
        price = int(draw.integers(0, 4)) * 100
        rows["bookings"].append(dict(
            booking_id=b, unit_id=b // 2, client_id=b, booking_price=D(price), agreement_threshold_amount=D(int(draw.integers(0, 3)) * 60),
            created_at=None if b % 9 == 0 else minute(draw.integers(0, 300))))
        for n in range(draw.integers(0, 3)):
            rows["agreements"].append(dict(agreement_id=100 * b + n, booking_id=b))
    for at in np.sort(draw.integers(0, 400, 300)):  # ids follow arrival
        payment += 1
        rows["receipts"].append(dict(payment_id=payment, booking_id=int(draw.integers(1, 64)), amount=D(int(draw.integers(-2, 6)) * 20),
                                     created_at=minute(at)))
    for event in range(120):
        agreement = rows["agreements"][draw.integers(0, len(rows["agreements"]))]["agreement_id"]
        entity, number = ("agreement", agreement) if event % 3 else ("booking", int(draw.integers(1, 62)))
        rows["status_events"].append(dict(event_id=event, event_time=minute(draw.integers(0, 400)), entity=entity, entity_id=number,
                                          new_status=str(draw.choice(["Done", "Cancelled", "done"]))))
    rows["receipts"] += rows["receipts"][:20]  # exported twice
    rows["status_events"] += rows["status_events"][:9]
    return rows


def replayed(rows: dict[str, list[dict]]) -> tuple[dict, dict]:
    """Statuses after each event of each booking, and the final status of each unit."""
    owner = {a["agreement_id"]: a["booking_id"] for a in rows["agreements"]}
    found, writes = {}, {}
    for b in rows["bookings"]:
        events = {("r", r["payment_id"]): (r["created_at"], 1, r["payment_id"], r["amount"]) for r in rows["receipts"] if r["booking_id"] == b["booking_id"]}
        for e in rows["status_events"]:
            mine = owner[e["entity_id"]] if e["entity"] == "agreement" else e["entity_id"]
            if mine == b["booking_id"] and (e["new_status"] == "Cancelled" or (e["new_status"], e["entity"]) == ("Done", "agreement")):
                events["s", e["event_id"]] = (e["event_time"], 2 + (e["new_status"] == "Cancelled"), e["event_id"], e["entity"])
        state, total = ("Holding", None, "Hold"), D(0)
        steps, last = [(b["booking_id"], *state)], None
        for at, step, ref, what in sorted(events.values(), key=lambda e: e[:3]):
            before = state
            if step == 1:
                total += what
                if state[1] is None and total >= b["agreement_threshold_amount"]:
                    state = ("Agreement Pending", "Pending", "Ready for Agreement")
                if total >= b["booking_price"]:
                    state = ("Completed", state[1], "Sold")
            elif step == 2:
                state = ("Payment Collection", "Done", "Payment Collection")
            else:
                state = ("Cancelled", "Cancelled" if state[1] or what == "agreement" else None, "Available")
            if step > 1 or state != before:
                steps.append((ref, *state))
                last = (at, step, ref)
        times = [e[0] for e in events.values()]
        last = last or (min([t for t in (b["created_at"], ) if t], default=dt.datetime.min), 0, b["booking_id"])
        found[b["booking_id"]] = steps
        writes[b["unit_id"]] = max(writes.get(b["unit_id"], (last, state[2])), (last, state[2]))
    return found, {unit: status for unit, (_, status) in writes.items()}


@pytest.mark.parametrize("seed,chunk", [(1, 1 << 16), (2, 7)])
def test_replay_matches_a_loop(spark, monkeypatch, seed, chunk):
    monkeypatch.setattr(running, "CHUNK_IDS", chunk)  # 7: a booking's receipts lie in many chunks
    rows = history(seed)
    steps, units = replayed(rows)
    got, final = {}, {}
    for r in sorted(rules.booking_lifecycle(ledger(spark, **rows)).collect(), key=lambda r: (r.booking_id, r.event_no)):
        got.setdefault(r.booking_id, []).append((r.ref_id, r.booking_status, r.agreement_status, r.unit_status))
        final[r.unit_id] = r.unit_final_status
        assert r.event_no == len(got[r.booking_id]) and r.is_last == (len(steps[r.booking_id]) == r.event_no)
    assert got == steps
    assert final == units
