"""The punctuality questions and their building blocks against DuckDB statements."""

from __future__ import annotations

import pytest
from oracle import assert_same

from railpulse.operators import models, questions
from railpulse.plans import jobs

CASES = [
    ("staged_movements", models.STAGED_MOVEMENTS_SQL),
    ("staged_companies", models.STAGED_COMPANIES_SQL),
    ("wide_fact", models.WIDE_FACT_SQL),
    ("curated_fact", models.CURATED_FACT_SQL),
    ("most_late_company", questions.MOST_LATE_COMPANY_SQL),
    ("most_on_time_company", questions.MOST_ON_TIME_COMPANY_SQL),
    ("most_off_route_train", questions.MOST_OFF_ROUTE_TRAIN_SQL),
    ("peak_late_hour", questions.PEAK_LATE_HOUR_SQL),
    ("never_late_or_off_route", questions.NEVER_LATE_OR_OFF_ROUTE_SQL),
    ("late_count_by_company", questions.LATE_COUNT_BY_COMPANY_SQL),
    ("late_count_by_hour", questions.LATE_COUNT_BY_HOUR_SQL),
    ("train_status_lists", questions.TRAIN_STATUS_LISTS_SQL),
    ("company_rank_by_late", questions.COMPANY_RANK_BY_LATE_SQL),
    ("late_count_by_company_name", questions.LATE_COUNT_BY_COMPANY_NAME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_question_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)
