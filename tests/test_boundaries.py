"""Boundary-condition tests for jobs, using synthetic events and hand-written expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from queuemill.plans.catalog import jobs
from tests.odd_tables import write_tables
from tests.support import as_multiset, run_concurrently

JOBS = jobs()
NOON = dt.datetime(2025, 3, 10, 12)
TICK = dt.timedelta(microseconds=1)
HALF_HOUR = dt.timedelta(minutes=30)
DAY = dt.timedelta(1)
LATER = NOON + 10 * DAY


def make_event(
    event_id: str,
    event_type: str,
    event_time: dt.datetime,
    amount: int | None = 10,
    **overrides,
) -> dict:
    return {
        "id": event_id,
        "type": f"bet.{event_type}",
        "customerid": "K1",
        "time": f"{event_time.isoformat()}Z",
        "Transaction": {"BaseAmount": amount},
        "received_at": event_time.replace(tzinfo=dt.UTC),
        **overrides,
    }


# Job name -> (input events, columns to compare, expected rows).
CASES = {
    "stream_match_settlements": (
        [
            make_event("1-1", "placed", NOON),
            make_event("1-2", "voided", NOON - TICK),
            make_event("1-3", "settled", NOON),
            make_event("1-4", "cashed_out", NOON + DAY),
            make_event("2-1", "placed", NOON),
            make_event("2-2", "settled", NOON + DAY + TICK),
        ],
        "bet outcome",
        [("1", "bet.settled"), ("1", "bet.cashed_out"), ("2", None)],
    ),
    "stream_customer_sessions": (
        [
            make_event("1-1", "placed", NOON),
            make_event("2-1", "placed", NOON + HALF_HOUR),
            make_event("3-1", "placed", NOON + HALF_HOUR),
            make_event("4-1", "placed", NOON + 2 * HALF_HOUR + TICK),
        ],
        "started_at bets",
        [(NOON, 3), (NOON + 2 * HALF_HOUR + TICK, 1)],
    ),
    "merge_running_totals": (
        [
            make_event("1-1", "placed", NOON, None, customerid=customer_id)
            for customer_id in (None, "", "", " ")
        ],
        "customerid messages base_total",
        [(None, 1, 0), ("", 2, 0), (" ", 1, 0)],
    ),
    "find_id_conflicts": (
        [
            make_event("1-1", "placed", NOON, subject=subject)
            for subject in (None, None, "")
        ]
        + [make_event("2-1", "placed", NOON, source=source) for source in (None, "")],
        "id messages versions differing",
        [("1-1", 3, 2, "subject")],
    ),
    "daily_open_stakes": (
        [
            make_event("tie-1", "placed", NOON, 7),
            make_event("tie-1", "placed", NOON, 5),
            make_event("tie-2", "settled", NOON - TICK),
            make_event("closed-1", "placed", NOON),
            make_event("closed-2", "settled", NOON),
            make_event("closed-3", "reversed", NOON),
            make_event("again-1", "placed", NOON, 100),
            make_event("again-2", "settled", NOON + DAY / 2 - TICK),
            make_event("again-3", "reversed", NOON + DAY / 2),
        ],
        "report_date open_bets open_stake reopened_bets",
        [(NOON.date(), 1, 5, 0), (NOON.date() + DAY, 2, 105, 1)],
    ),
    "stream_resequence_bets": (
        [
            make_event("1-2", "settled", NOON),
            make_event("1-02", "settled", LATER),
            make_event("1-1", "placed", LATER),
            make_event("1-4", "settled", NOON),
            make_event("1-0", "placed", NOON),
            make_event("1-00003", "placed", NOON),
        ],
        "step copies arrived_at status released_at waiting_for",
        [
            (1, 1, LATER, "released", LATER, None),
            (2, 2, NOON, "released", LATER, None),
            (4, 1, NOON, "held", None, 3),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("boundaries")

    def run_job(test):
        name = test.callspec.params["name"]
        events, columns, _ = CASES[name]
        data_dir = write_tables(root / name, {"bet_events": events}, files=2)
        return as_multiset(JOBS[name](spark, data_dir).select(columns.split()))

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_handles_boundary_conditions(request, results, name):
    assert results[request.node].result() == as_multiset(CASES[name][2])
