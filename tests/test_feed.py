"""The change feed on made-up events with repeats, bad rows, late and out-of-order rows."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from conftest import adjacency, arcs_df, brute_cliques, simple
from trigon.operators import feed, replay, triangles

T0 = dt.datetime(2026, 1, 1)
SNAP = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5)]


def at(hours):
    return T0 + dt.timedelta(hours=hours)


# Made-up events: (event_id, user_id, friend_id, action, event_time, received_at).
EVENTS = [
    (1, 2, 4, "add", at(1), at(1)),
    (1, 2, 4, "add", at(1), at(1)),            # delivered twice
    (2, 4, 1, " ADD ", at(2), at(2)),
    (3, 3, 1, "Remove", at(30), at(30)),
    (4, 1, 3, "add", at(29), at(80)),           # older than event 3, arrives late
    (5, 5, 5, "add", at(3), at(3)),             # names one account twice
    (6, 5, None, "add", at(3), at(3)),
    (7, 5, 1, "block", at(3), at(3)),
    (8, 5, 2, "add", None, at(3)),
    (9, 2, 4, "remove", at(50), at(49)),        # slight clock skew
    (10, 4, 5, "remove", at(51), at(51)),
    (11, 4, 5, "add", at(52), at(52)),
]
SCHEMA = "event_id bigint, user_id bigint, friend_id bigint, action string, event_time timestamp, received_at timestamp"


@pytest.fixture(scope="module")
def frames(spark):
    return arcs_df(spark, SNAP), spark.createDataFrame(EVENTS, SCHEMA)


def replayed():
    """Sequential replay in (event_time, event_id) order; returns the graph and per-day rows."""
    adj = adjacency(simple(SNAP))
    t = len(brute_cliques(simple(SNAP), 3))
    valid = sorted({e for e in EVENTS if e[2] is not None and e[2] != e[1] and e[4] is not None
                    and e[3].strip().lower() in ("add", "remove")}, key=lambda e: (e[4], e[0]))
    days = {}
    for eid, a, b, act, ts, _ in valid:
        row = days.setdefault(ts.date(), [0, 0, 0])
        adj.setdefault(a, set()), adj.setdefault(b, set())
        if act.strip().lower() == "add" and b not in adj[a]:
            c = len(adj[a] & adj[b]); row[0] += c; t += c; adj[a].add(b); adj[b].add(a)
        elif act.strip().lower() == "remove" and b in adj[a]:
            adj[a].discard(b); adj[b].discard(a); c = len(adj[a] & adj[b]); row[1] += c; t -= c
        row[2] = t
    edges = {(min(a, b), max(a, b)) for a in adj for b in adj[a]}
    return edges, sorted((d, c, x, tt) for d, (c, x, tt) in days.items())


def test_quarantine_reasons(frames):
    _, ev = frames
    got = {(r.event_id, r.reason) for r in feed.friend_event_quarantine(ev).collect()}
    assert got == {(5, "self"), (6, "no_friend"), (7, "bad_action"), (8, "no_time")}


def test_dedupe_keeps_each_valid_event_once(frames):
    _, ev = frames
    got = feed.friend_event_dedupe(ev).collect()
    assert sorted(r.event_id for r in got) == [1, 2, 3, 4, 9, 10, 11]
    assert {r.action for r in got} == {"add", "remove"}
    assert all(r.u < r.v for r in got)


def test_current_graph_is_decided_by_event_time(frames):
    arcs, ev = frames
    want, _ = replayed()
    got = {(r.u, r.v) for r in feed.friendship_merge(arcs, ev).collect()}
    assert got == want
    assert (1, 3) not in got


def test_triangle_delta_and_daily_replay(frames):
    arcs, ev = frames
    want_edges, want_days = replayed()
    got_days = sorted(tuple(r) for r in replay.triangles_closed_per_day(arcs, ev).collect())
    assert got_days == want_days
    d = feed.triangle_count_delta(arcs, ev).first()
    assert d["after"] == len(brute_cliques(want_edges, 3))
    assert d["after"] - d["before"] == d["created"] - d["destroyed"]


def test_daily_changes_leave_out_late_rows(frames):
    _, ev = frames
    got = {r.day: (r.adds, r.removes, r.late_dropped) for r in feed.daily_friendship_changes(ev).collect()}
    assert got == {dt.date(2026, 1, 1): (2, 0, 0), dt.date(2026, 1, 2): (0, 1, 1),
                   dt.date(2026, 1, 3): (1, 2, 0)}
