"""Approximate aggregates and sampling against exact brute-force answers."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from railpulse.plans import jobs
from railpulse.sources.tables import read_movements

SCALES = ["sf0.01", "odd"]


def _tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_percentiles_lie_within_rank_error(spark, scale):
    rows = read_movements(spark, _tables(scale)).where("variation_status = 'LATE' and timetable_variation is not null")
    groups = defaultdict(list)
    for r in rows.select("toc_id", "timetable_variation").collect():
        groups[r.toc_id].append(r.timetable_variation)
    got = {r.toc_id: r for r in jobs.delay_percentiles_by_company(spark, _tables(scale)).collect()}
    assert set(got) == set(groups)
    for toc, values in groups.items():
        values.sort()
        n = len(values)
        assert got[toc].late_reports == n
        for q, v in ((0.5, got[toc].p50), (0.9, got[toc].p90), (0.99, got[toc].p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_trains_within_five_percent(spark, scale):
    exact = {(r.toc_id, r.day): r for r in jobs.distinct_trains_per_company_day(spark, _tables(scale)).collect()}
    approx = {(r.toc_id, r.day): r for r in jobs.approx_distinct_trains_per_company_day(spark, _tables(scale)).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert approx[k].reports == e.reports
        assert abs(approx[k].trains - e.trains) <= 0.05 * e.trains


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_late_locations(spark, scale):
    late = read_movements(spark, _tables(scale)).where("variation_status = 'LATE' and loc_stanox is not null")
    counts = Counter(r.loc_stanox for r in late.select("loc_stanox").collect())
    total = sum(counts.values())
    got = {r.loc_stanox: r.late_reports_estimate for r in jobs.approx_top_late_locations(spark, _tables(scale)).collect()}
    for loc, c in counts.items():
        if c >= 0.005 * total:
            assert loc in got
        if c < 0.004 * total:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - counts[loc]) <= 0.001 * total


@pytest.mark.parametrize("scale", SCALES)
def test_stratified_sample_sizes_and_repeatability(spark, scale):
    movements = read_movements(spark, _tables(scale))
    sizes = Counter(r.toc_id for r in movements.select("toc_id").collect())
    first = jobs.stratified_sample_reports(spark, _tables(scale))
    rows = first.collect()
    got = Counter(r.toc_id for r in rows)
    for toc, n in sizes.items():
        assert abs(got.get(toc, 0) - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1
    again = jobs.stratified_sample_reports(spark, _tables(scale)).collect()
    assert Counter(rows) == Counter(again)
    # every sampled row is a stored row, and no stored copy is used twice
    stored = Counter(movements.collect())
    assert all(stored[r] >= c for r, c in Counter(rows).items())
