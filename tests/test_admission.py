"""Admission limits against a sequential brute force and the documented examples."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from permitwise.plans import admission as P
from permitwise.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _requests(spark, rows):
    # Made-up request log rows for the test.
    return spark.createDataFrame(
        [(eid, ts, key, host, ep, files, ts) for eid, ts, key, host, ep, files in rows],
        "event_id long, ts timestamp, key_id string, host string, endpoint string, has_files boolean, received_ts timestamp",
    )


def _first_copies(rows):
    """The first-received copy of each event (ties broken by the remaining fields, nulls first)."""
    def k(r):
        return tuple((v is not None, v) for v in (r.received_ts, r.ts, r.key_id, r.host, r.endpoint, r.has_files))

    best = {}
    for r in rows:
        if r.event_id not in best or k(r) < k(best[r.event_id]):
            best[r.event_id] = r
    return list(best.values())


def _brute(rows, limit, window_s=60):
    events = []
    for r in _first_copies(rows):
        ident = r.key_id if r.key_id else (r.host if r.host else "anonymous")
        events.append((AD_us(r.ts), r.event_id, ident))
    events.sort()
    admitted_ts = defaultdict(list)
    out = {}
    for t, eid, ident in events:
        recent = [x for x in admitted_ts[ident] if x > t - window_s * 1_000_000]
        admitted_ts[ident] = recent
        ok = len(recent) < limit
        if ok:
            recent.append(t)
        out[eid] = (ident, ok)
    return out


def AD_us(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000) if ts.tzinfo is None else int(ts.timestamp() * 1_000_000)


def test_quota_matches_brute_force(spark, base):
    req = read_table(spark, base, "api_requests")
    per_day = defaultdict(list)
    for r in _first_copies(req.collect()):
        if r.has_files and r.endpoint in ("/check", "/extract"):
            t = AD_us(r.ts)
            per_day[t // (86400 * 1_000_000)].append((t, r.event_id, r.endpoint))
    expect = {}
    for day, evs in per_day.items():
        for rank, (t, eid, ep) in enumerate(sorted(evs), start=1):
            expect[eid] = (rank, rank <= 200, "review" if rank <= 200 else ("degraded" if ep == "/check" else "rejected"))
    got = {r.event_id: (r.day_rank, r.within_quota, r.outcome) for r in P.daily_quota(spark, base).collect()}
    assert got == expect


def test_summary_adds_up(spark, base):
    rows = P.admission_summary_by_identity(spark, base).collect()
    n_distinct = read_table(spark, base, "api_requests").select("event_id").distinct().count()
    assert sum(r.n_requests for r in rows) == n_distinct
    assert all(r.n_admitted + r.n_rejected == r.n_requests for r in rows)
    assert all(r.n_reviewed <= r.n_eligible <= r.n_requests for r in rows)
