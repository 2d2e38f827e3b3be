"""Job parameters from Spark confs and work folders under the shared checkpoint folder."""

from __future__ import annotations

from datetime import date

from railpulse.config import checkpoint_root, param, prepare_session, work_dir


def test_params_take_the_type_of_their_default(spark):
    spark.conf.set("railpulse.test_day", "2023-10-01")
    spark.conf.set("railpulse.test_flag", "true")
    spark.conf.set("railpulse.test_share", "0.25")
    try:
        assert param(spark, "test_day", date(2020, 1, 1)) == date(2023, 10, 1)
        assert param(spark, "test_flag", False) is True
        assert param(spark, "test_share", 0.1) == 0.25
        assert param(spark, "test_missing", 7) == 7
    finally:
        for key in ("test_day", "test_flag", "test_share"):
            spark.conf.unset(f"railpulse.{key}")


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(root) and second.startswith(root) and first != second


def test_jobs_pin_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    prepare_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
