"""Published views answer from any session and read the stored files when queried."""

from __future__ import annotations

from datetime import date

from oracle import rows_of_spark

from railpulse.plans import jobs, views


def test_views_give_the_queries_rows_in_another_session(spark, sf001):
    jobs.publish_model_views(spark, sf001)
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    for name in views.VIEW_NAMES:
        assert rows_of_spark(other.table(name)) == rows_of_spark(getattr(jobs, name)(spark, sf001)), name
