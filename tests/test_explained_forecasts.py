"""Shapley values against all orders of inputs, and interval widths and issue curves against plain versions."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from math import ceil, expm1, log1p

import numpy as np
import pytest
from permitwise.plans import fixed_model, permits


def test_interval_width_is_an_order_statistic_of_one_year(spark, base):
    scores = {r.permit_id: r.log_wait for r in fixed_model.model_scores(spark, base).collect()}
    slow = [(r.filed_year, r.wait_days, scores[r.permit_id]) for r in fixed_model.known_rows(spark, base).collect() if r.is_fast_track == 0 and r.permit_id in scores]
    misses = sorted(abs(log1p(days) - z) for year, days, z in slow if year == 2023)
    width = misses[ceil(Fraction(4, 5) * (len(misses) + 1)) - 1]
    found = {r.filed_year: r for r in fixed_model.calibrate_intervals(spark, base).collect()}
    assert set(found) == {year for year, *_ in slow if year > 2023}
    for year, r in found.items():
        of_year = [(days, z) for y, days, z in slow if y == year]
        assert r.half_width == pytest.approx(width) and r.n_permits == len(of_year)
        assert r.coverage == pytest.approx(np.mean([abs(log1p(days) - z) <= width + 1e-12 for days, z in of_year]))
        assert r.mean_days == pytest.approx(np.mean([max(0, expm1(z + width)) - max(0, expm1(z - width)) for _, z in of_year]))


def test_issue_curves_count_permits_that_still_wait(spark, base):
    rows = permits.clean_permit_table(spark, base, keep_pending=True, keep=["commercialresidential"]).filter("createddate is not null").collect()
    latest = max(r.createddate for r in permits.parse_date_columns(spark, base).collect() if r.createddate)
    watched = defaultdict(list)
    for r in rows:
        issued = r.issuedate is not None and r.issuedate <= latest
        watched[r.commercialresidential].append((((r.issuedate if issued else latest) - r.createddate).days, issued))
    expected = {}
    for group, seen in watched.items():
        share = 1.0
        for day in sorted({d for d, issued in seen if issued}):
            n, k = sum(d >= day for d, _ in seen), sum(d == day and issued for d, issued in seen)
            share *= 1 - k / n
            expected[group, day] = (n, k, pytest.approx(share, abs=1e-12))
    assert {(r.commercialresidential, r.wait_days): (r.n_watched, r.n_issued, r.share_waiting) for r in permits.issue_curves(spark, base).collect()} == expected
