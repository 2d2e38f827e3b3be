"""Quality checks, lookup diagnostics and punctuality analytics against DuckDB statements."""

from __future__ import annotations

import pytest
from oracle import assert_same

from railpulse.operators import lookup, punctuality, quality
from railpulse.plans import jobs

CASES = [
    ("quality_report", quality.QUALITY_REPORT_SQL),
    ("accepted_value_violations", quality.ACCEPTED_VALUE_VIOLATIONS_SQL),
    ("quality_failures_by_day", quality.QUALITY_FAILURES_BY_DAY_SQL),
    ("unmatched_company_codes", lookup.UNMATCHED_COMPANY_CODES_SQL),
    ("duplicate_company_codes", lookup.DUPLICATE_COMPANY_CODES_SQL),
    ("join_fanout_report", lookup.JOIN_FANOUT_REPORT_SQL),
    ("company_day_punctuality", punctuality.COMPANY_DAY_PUNCTUALITY_SQL),
    ("company_late_share", punctuality.COMPANY_LATE_SHARE_SQL),
    ("peak_late_hour_per_day", punctuality.PEAK_LATE_HOUR_PER_DAY_SQL),
    ("most_late_company_per_day", punctuality.MOST_LATE_COMPANY_PER_DAY_SQL),
    ("late_by_location_top20", punctuality.LATE_BY_LOCATION_TOP20_SQL),
    ("off_route_hotspots", punctuality.OFF_ROUTE_HOTSPOTS_SQL),
    ("mean_lateness_by_company", punctuality.MEAN_LATENESS_BY_COMPANY_SQL),
    ("distinct_trains_per_company_day", punctuality.DISTINCT_TRAINS_PER_COMPANY_DAY_SQL),
    ("late_rate_rolling_7day", punctuality.LATE_RATE_ROLLING_7DAY_SQL),
    ("late_day_over_day", punctuality.LATE_DAY_OVER_DAY_SQL),
    ("late_spike_days", punctuality.LATE_SPIKE_DAYS_SQL),
    ("hourly_late_profile_by_company", punctuality.HOURLY_LATE_PROFILE_BY_COMPANY_SQL),
    ("status_rollup_by_company", punctuality.STATUS_ROLLUP_BY_COMPANY_SQL),
    ("company_month_late_ranking", punctuality.COMPANY_MONTH_LATE_RANKING_SQL),
    ("company_delay_minutes_by_day", punctuality.COMPANY_DELAY_MINUTES_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, name, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_invalid_movements(spark, scale):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.quarantine_invalid_movements(spark, tables), tables, quality.QUARANTINE_INVALID_MOVEMENTS_SQL)
