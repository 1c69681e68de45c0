"""Bookmark state equals a one-by-one replay of the actions; intents follow their rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hirescope.operators import activity as A
from hirescope.sources.tables import BOOKMARKS, read_table

from tests import brute


def _state(df):
    return sorted((r.user_id, r.job_id, r.status, r.applied_at) for r in df.collect())


def test_saved_state_edge_cases(spark):
    # Made-up action log of two users, covering ties, late events, clear and remove.
    t0 = datetime(2025, 8, 1)

    def ev(i, minutes, user, job, action, status=None):
        return (i, t0 + timedelta(minutes=minutes), user, job, action, status)

    rows = [
        ev(1, 0, 1, "a", "save"), ev(2, 1, 1, "a", "status", "applied"),
        ev(3, 2, 1, "a", "status", "rejected"),          # applied_at is kept
        ev(4, 3, 1, "b", "save"), ev(5, 4, 1, None, "clear"),
        ev(6, 5, 1, "b", "save"),                        # saved again after clear
        ev(7, 5, 1, "c", "save"), ev(8, 5, 1, "c", "remove"),  # same ts: event_id orders
        ev(20, 1, 1, "d", "remove"), ev(9, 0, 1, "d", "save"),  # late remove still wins
        ev(10, 0, 2, "a", "status", "applied"), ev(11, 1, 2, "a", "remove"),
        ev(12, 2, 2, "a", "save"),                       # remove erased the status
        ev(13, 3, 2, "b", "save"), ev(14, 4, 2, "b", "save"),
    ]
    got = _state(A.saved_job_state(spark.createDataFrame(rows, BOOKMARKS)))
    assert got == [(1, "b", "interested", None), (2, "a", "interested", None),
                   (2, "b", "interested", None)]
    events = [dict(zip(BOOKMARKS.fieldNames(), r)) for r in rows]
    assert got == brute.fold_bookmarks(events)


def test_clear_keeps_status_for_a_later_save(spark):
    # Made-up log: status survives a clear and shows when the job is saved again.
    t0 = datetime(2025, 8, 1)
    rows = [(1, t0, 1, "a", "save", None),
            (2, t0 + timedelta(minutes=1), 1, "a", "status", "applied"),
            (3, t0 + timedelta(minutes=2), 1, None, "clear", None),
            (4, t0 + timedelta(minutes=3), 1, "a", "save", None)]
    got = _state(A.saved_job_state(spark.createDataFrame(rows, BOOKMARKS)))
    assert got == [(1, "a", "applied", t0 + timedelta(minutes=1))]
