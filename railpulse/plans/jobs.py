"""Runnable jobs: each reads the stored tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``movements.parquet``, ``operating_companies.parquet``, ``landed_files.parquet``
and ``load_runs.parquet``. Parameters come from Spark confs named
``railpulse.<name>`` (for example ``railpulse.as_of``); the defaults below
reproduce the sample reporting run over 2023-08-01..2023-11-08.
Results are lazy DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.config import param, prepare_session, work_dir
from railpulse.functions.time import raw_lower_bound
from railpulse.operators import approx, connections, dedup, fleet, journeys, knock_on, loads, lookup, ml, models, network, profile, punctuality
from railpulse.operators import quality, questions, travel_times
from railpulse.plans import ingest, refresh, repair, views
from railpulse.schema import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA
from railpulse.sources import csv_lake, day_table, extract, landed
from railpulse.sources.tables import read_companies, read_landed_files, read_load_runs, read_movements, table_path
from railpulse.streaming import movement_streams as streams

# Reporting date of the trailing-window questions (cutoff = as_of - 30 days).
DEFAULT_AS_OF = date(2023, 11, 8)


def _curated(spark: SparkSession, tables_dir: str, lookback_from: date | None = None) -> DataFrame:
    """The curated fact; with ``lookback_from`` the raw scan skips reports too old for the window."""
    prepare_session(spark)
    raw = read_movements(spark, tables_dir)
    if lookback_from is not None:
        raw = raw.where(F.col("actual_timestamp") >= raw_lower_bound(lookback_from))
    return models.build_curated(raw, read_companies(spark, tables_dir))


def _as_of(spark: SparkSession) -> date:
    return param(spark, "as_of", DEFAULT_AS_OF)


# --- model layers -------------------------------------------------------------


def staged_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw movements with the four event times as London wall-clock time."""
    prepare_session(spark)
    return models.staged_movements(read_movements(spark, tables_dir))


def staged_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company lookup as (toc_id, company_name), no deduplication."""
    prepare_session(spark)
    return models.staged_companies(read_companies(spark, tables_dir))


def wide_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged movements joined to companies: 30 columns, repeated codes multiply rows."""
    prepare_session(spark)
    staged = models.staged_movements(read_movements(spark, tables_dir))
    return models.wide_fact(staged, models.staged_companies(read_companies(spark, tables_dir)))


def curated_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven columns the punctuality questions read."""
    return _curated(spark, tables_dir)


# --- the punctuality questions -------------------------------------------------


def most_late_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with the most LATE reports in the 30 days before as_of, ties kept."""
    as_of = _as_of(spark)
    return questions.most_late_company(_curated(spark, tables_dir, as_of), as_of)


def most_on_time_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with the most ON TIME reports in the 30 days before as_of, ties kept."""
    as_of = _as_of(spark)
    return questions.most_on_time_company(_curated(spark, tables_dir, as_of), as_of)


def most_off_route_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains with the most OFF ROUTE reports over all history, ties kept."""
    return questions.most_off_route_train(_curated(spark, tables_dir))


def peak_late_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single London hour of day with the most LATE reports over all history."""
    return questions.peak_late_hour(_curated(spark, tables_dir))


def never_late_or_off_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains never LATE, never OFF ROUTE and never without a status.

    The company join only repeats rows and cannot change which trains
    qualify, so this reads the movements alone.
    """
    prepare_session(spark)
    return questions.never_late_or_off_route(read_movements(spark, tables_dir))


def late_count_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE and all reports per company code over all history."""
    return questions.late_count_by_company(_curated(spark, tables_dir))


def late_count_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE reports per London hour of day over all history."""
    return questions.late_count_by_hour(_curated(spark, tables_dir))


def train_status_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each train's sorted list of statuses, one per joined row."""
    return questions.train_status_lists(_curated(spark, tables_dir))


def company_rank_by_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All company codes ranked by LATE reports."""
    return questions.company_rank_by_late(_curated(spark, tables_dir))


def late_count_by_company_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE reports since the cutoff per code and company name."""
    as_of = _as_of(spark)
    return questions.late_count_by_company_name(_curated(spark, tables_dir, as_of), as_of)


# --- lookup diagnostics ---------------------------------------------------------


def unmatched_company_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement company codes with no lookup row, with report counts and time span."""
    prepare_session(spark)
    return lookup.unmatched_company_codes(read_movements(spark, tables_dir), read_companies(spark, tables_dir))


def duplicate_company_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes listed more than once and their names."""
    prepare_session(spark)
    return lookup.duplicate_company_codes(read_companies(spark, tables_dir))


def join_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the company join does to the row count."""
    prepare_session(spark)
    return lookup.join_fanout_report(read_movements(spark, tables_dir), read_companies(spark, tables_dir))


# --- data quality ----------------------------------------------------------------


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return models.staged_movements(read_movements(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-check column contract on staged movements."""
    return quality.quality_report(_staged(spark, tables_dir))


def accepted_value_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside each accepted-values list, with counts."""
    prepare_session(spark)
    return quality.accepted_value_violations(read_movements(spark, tables_dir))


def quality_failures_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing rows per London day and row check."""
    return quality.failures_by_day(_staged(spark, tables_dir))


# --- punctuality analytics --------------------------------------------------------


def _movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_movements(spark, tables_dir)


def company_day_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of each status per company and London day."""
    return punctuality.company_day_punctuality(_movements(spark, tables_dir))


def company_late_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE share of timed reports per company, with a league rank."""
    return punctuality.company_late_share(_movements(spark, tables_dir))


def peak_late_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour with the most LATE reports on each London day."""
    return punctuality.peak_late_hour_per_day(_movements(spark, tables_dir))


def most_late_company_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The companies with the most LATE reports on each London day."""
    return punctuality.most_late_company_per_day(_movements(spark, tables_dir))


def late_by_location_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 locations with the most LATE reports, ties kept."""
    return punctuality.late_by_location_top20(_movements(spark, tables_dir))


def off_route_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten locations with the most OFF ROUTE reports, ties kept."""
    return punctuality.off_route_hotspots(_movements(spark, tables_dir))


def mean_lateness_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes late per company over its LATE reports."""
    return punctuality.mean_lateness_by_company(_movements(spark, tables_dir))


def distinct_trains_per_company_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct trains per company and London day."""
    return punctuality.distinct_trains_per_company_day(_movements(spark, tables_dir))


def late_rate_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE and all reports over the trailing seven days per company and day."""
    return punctuality.late_rate_rolling_7day(_movements(spark, tables_dir))


def late_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE reports per company and day against the previous day."""
    return punctuality.late_day_over_day(_movements(spark, tables_dir))


def late_spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company days with a LATE count far above their trailing 14-day baseline."""
    return punctuality.late_spike_days(_movements(spark, tables_dir))


def company_delay_minutes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes late, minutes early and net delay per company and London day."""
    return punctuality.company_delay_minutes_by_day(_movements(spark, tables_dir))


def hourly_late_profile_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LATE and all reports per company and London hour."""
    return punctuality.hourly_late_profile_by_company(_movements(spark, tables_dir))


def status_rollup_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report counts per company and status with subtotals and a grand total."""
    return punctuality.status_rollup_by_company(_movements(spark, tables_dir))


def company_month_late_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top three companies by LATE reports in each London month."""
    return punctuality.company_month_late_ranking(_movements(spark, tables_dir))


# --- per-train sequences -----------------------------------------------------------


def train_delay_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed delay of every report against the train's previous report."""
    return journeys.train_delay_change(_movements(spark, tables_dir))


def longest_late_streak_per_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each train's longest run of consecutive LATE reports."""
    return journeys.longest_late_streak_per_train(_movements(spark, tables_dir))


def delay_recovered_trains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains once 5+ minutes late that finished on time or early."""
    return journeys.delay_recovered_trains(_movements(spark, tables_dir))


def dwell_times_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell times between arrival and departure per location."""
    return journeys.dwell_times_by_location(_movements(spark, tables_dir))


def section_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running times between consecutive locations per location pair."""
    return journeys.section_running_times(_movements(spark, tables_dir))


def train_journey_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per train."""
    return journeys.train_journey_summary(_movements(spark, tables_dir))


def service_destination_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, runs that reached their destination late."""
    return journeys.service_destination_punctuality(_movements(spark, tables_dir))


def rename_merged_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per real train, its changed identities merged."""
    return journeys.rename_merged_journeys(_movements(spark, tables_dir))


def late_minutes_by_route_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes of delay gained or lost between consecutive locations."""
    return journeys.late_minutes_by_route_section(_movements(spark, tables_dir))


def train_call_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop of every train with planned and actual times, corrections applied."""
    # Repeats change no least or greatest time, so they stay and only the columns used are shuffled.
    return journeys.train_call_sheet(dedup.apply_corrections(_movements(spark, tables_dir), already_distinct=True))


def missed_connections_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often passengers changing trains miss their connection, per location, corrections applied."""
    return connections.missed_connections_by_location(dedup.apply_corrections(_movements(spark, tables_dir)))


def held_up_departures_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much departure delay arises behind an earlier train, per location, corrections applied."""
    return knock_on.held_up_departures_by_location(dedup.apply_corrections(_movements(spark, tables_dir)))


def journey_times_between_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned, actual and advisable travel time between locations that a train connects, corrections applied."""
    return travel_times.journey_times_between_locations(train_call_sheet(spark, tables_dir))


def peak_trains_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trains each company had under way at one moment of each London day, and when."""
    # A run's first and last report are the same with repeats, so these needn't be removed.
    return fleet.peak_trains_running(dedup.apply_corrections(_movements(spark, tables_dir), already_distinct=True))


def warehouse_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, gaps, distinct values and most frequent value of every column of both warehouse tables."""
    movements, companies = _movements(spark, tables_dir), read_companies(spark, tables_dir)
    described = profile.describe_columns(movements, "movements")
    return described.unionByName(profile.describe_columns(companies, "operating_companies"))


def unreported_calls_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that trains announced but never reported, per location."""
    return connections.unreported_calls_by_location(_movements(spark, tables_dir))


# --- repeats and corrections --------------------------------------------------------


def duplicate_reports_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeat rows per UTC day."""
    return dedup.duplicate_reports_by_day(_movements(spark, tables_dir))


# --- load log and landed files --------------------------------------------------------

# Date range checked for missing landed days.
DEFAULT_LANDED_START = date(2023, 8, 1)
DEFAULT_LANDED_END = date(2023, 11, 8)


def _table_dir(spark: SparkSession, job: str) -> str:
    """The folder of the lasting tables, ``railpulse.table_root``; if unset, a new one for this run.

    Loaded days are kept in ``movements``, rows without repeats in ``distinct_movements``, corrected ones in
    ``current_movements`` and streamed ones in ``streamed_movements``.
    """
    return param(spark, "table_root", "").rstrip("/") or work_dir(spark, job)


def latest_load_status_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and latest outcome per file in the load log."""
    prepare_session(spark)
    return loads.latest_load_status_per_file(read_load_runs(spark, tables_dir))


def load_attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, files and mean duration per load status."""
    prepare_session(spark)
    return loads.load_attempt_stats(read_load_runs(spark, tables_dir))


def landed_file_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV records against raw text lines per landed file."""
    prepare_session(spark)
    return landed.record_counts(read_landed_files(spark, tables_dir))


def missing_landed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the range with no usable landed file."""
    prepare_session(spark)
    start = param(spark, "landed_start", DEFAULT_LANDED_START)
    end = param(spark, "landed_end", DEFAULT_LANDED_END)
    return loads.missing_landed_days(landed.record_counts(read_landed_files(spark, tables_dir)), start, end)


def load_landed_files_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed CSV files into day partitions, rejecting whole files with a bad record."""
    prepare_session(spark)
    root = _table_dir(spark, "load_landed_files_strict")
    return ingest.load_landed_strict(
        spark, read_landed_files(spark, tables_dir), f"{root}/movements", f"{root}/rejected_files"
    )


def quarantine_bad_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good landed records to day partitions, bad ones to a quarantine table with their reason."""
    prepare_session(spark)
    root = _table_dir(spark, "quarantine_bad_csv_records")
    return ingest.quarantine_landed(spark, read_landed_files(spark, tables_dir), f"{root}/movements", f"{root}/quarantine")


def resume_interrupted_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload landed files whose latest attempt did not end well, logging the new attempts."""
    prepare_session(spark)
    root = _table_dir(spark, "resume_interrupted_loads")
    log_path = f"{root}/load_runs"
    # A lasting log keeps the attempts of earlier runs.
    read_load_runs(spark, tables_dir).write.mode("ignore").parquet(log_path)
    return ingest.resume_loads(
        spark, read_landed_files(spark, tables_dir), log_path, f"{root}/movements", f"{root}/rejected_files"
    )


# --- extract, land and load ---------------------------------------------------------------

# Sample run parameters: the day loaded, the day exported, and the backfill range.
DEFAULT_DS = date(2023, 9, 10)
DEFAULT_EXPORT_DS = date(2023, 10, 29)
DEFAULT_BACKFILL_START = date(2023, 7, 30)
DEFAULT_BACKFILL_END = date(2023, 11, 10)


def day_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 29 columns of one UTC day, the day filter applied at the source scan."""
    prepare_session(spark)
    return extract.filter_event_day(read_movements(spark, tables_dir), param(spark, "ds", DEFAULT_DS))


def export_day_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one UTC day as CSV at its fixed key in the lake and read it back."""
    prepare_session(spark)
    ds = param(spark, "export_ds", DEFAULT_EXPORT_DS)
    root = param(spark, "lake_root", "") or work_dir(spark, "lake")
    day_rows = extract.filter_event_day(read_movements(spark, tables_dir), ds)
    path = csv_lake.land_day(day_rows, root, ds)
    if path is None:
        return spark.createDataFrame([], MOVEMENT_SCHEMA)
    return csv_lake.read_day_csv(spark, path)


def ingest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract, land, load and reconcile one UTC day into the day-partitioned table."""
    prepare_session(spark)
    root = _table_dir(spark, "ingest_day")
    return ingest.ingest_day(
        spark, read_movements(spark, tables_dir), f"{root}/lake", f"{root}/movements", param(spark, "ds", DEFAULT_DS)
    )


def backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of a range that the day-partitioned table lacks in one job."""
    prepare_session(spark)
    root = _table_dir(spark, "backfill_range")
    return ingest.backfill_range(
        spark,
        read_movements(spark, tables_dir),
        f"{root}/movements",
        param(spark, "backfill_start", DEFAULT_BACKFILL_START),
        param(spark, "backfill_end", DEFAULT_BACKFILL_END),
        param(spark, "backfill_replace", False),
    )


DEFAULT_RESTORE_MOMENT = "2023-10-15T00:00:00+00:00"
DEFAULT_REFRESH_DS = date(2023, 11, 8)


def restore_table_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the day-partitioned table as it stood at a moment, from landed files and the load log."""
    prepare_session(spark)
    root = work_dir(spark, "restore_table_as_of")
    moment = datetime.fromisoformat(param(spark, "restore_moment", DEFAULT_RESTORE_MOMENT))
    files, runs = read_landed_files(spark, tables_dir), read_load_runs(spark, tables_dir)
    return repair.restore_table_as_of(spark, files, runs, moment, f"{root}/movements", f"{root}/quarantine")


def daily_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, reconcile, check and publish the lasting table for one day, and answer the five questions."""
    prepare_session(spark)
    root = _table_dir(spark, "daily_warehouse_refresh")
    movements, companies = read_movements(spark, tables_dir), read_companies(spark, tables_dir)
    return refresh.daily_warehouse_refresh(spark, movements, companies, root, param(spark, "refresh_ds", DEFAULT_REFRESH_DS))


# --- stored tables: repeats, corrections and views -----------------------------------------


def dedup_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each distinct movement row once into a table partitioned by UTC day; return its rows."""
    prepare_session(spark)
    target = f"{_table_dir(spark, 'dedup_movements')}/distinct_movements"
    distinct = dedup.dedup_movements(read_movements(spark, tables_dir))
    day_table.overwrite_days(day_table.with_day(distinct), target, allow_null=True, together=True)
    return day_table.read_day_table(spark, target).select(*MOVEMENT_COLUMNS)


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Let corrections replace what they correct in the stored table of current reports; return its rows.

    The first run writes the table. Later runs on a lasting table rewrite only the days whose current reports have changed.
    """
    prepare_session(spark)
    target = f"{_table_dir(spark, 'apply_corrections')}/current_movements"
    current = day_table.with_day(dedup.apply_corrections(read_movements(spark, tables_dir)))
    if day_table.read_day_table(spark, target).isEmpty():
        day_table.overwrite_days(current, target, allow_null=True, together=True)
    else:
        repair.resync_days(spark, current, target)
        undated = current.where("ds IS NULL").checkpoint(eager=True)
        day_table.clear_days(spark, target, [None])
        day_table.overwrite_days(undated, target, allow_null=True)
    return day_table.read_day_table(spark, target).select(*MOVEMENT_COLUMNS)


def publish_model_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the nine model views over the stored tables and count each view's rows."""
    prepare_session(spark)
    movements, companies = (views.stored_files(table_path(tables_dir, name)) for name in ("movements", "operating_companies"))
    views.publish_model_views(spark, movements, companies, _as_of(spark))
    return views.view_row_counts(spark)


# --- streaming --------------------------------------------------------------------------
# Each job streams the movement files of ``tables_dir`` until caught up, then
# returns the result read back from its sink.


def _stream(spark: SparkSession, tables_dir: str):
    prepare_session(spark)
    # A stream takes a single file only through a pattern; this one matches no other name.
    return streams.movement_stream(spark, f"{tables_dir.rstrip('/')}/[m]ovements.parquet")


def stream_ingest_to_day_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream reports into UTC-day partitions exactly once; rows per stored day."""
    source = _stream(spark, tables_dir)
    root = _table_dir(spark, "stream_ingest_to_day_partitions")
    streams.ingest_to_day_partitions(source, f"{root}/streamed_movements", f"{root}/stream_ingest_checkpoint")
    return day_table.stored_day_counts(spark, f"{root}/streamed_movements")


def stream_late_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming reports and LATE reports per company and event-time hour."""
    source = _stream(spark, tables_dir)
    root = work_dir(spark, "stream_late_counts_hourly")
    streams.late_counts_hourly(source, f"{root}/counts", f"{root}/checkpoint")
    return streams.current_rows(spark, f"{root}/counts")


def stream_train_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each train's latest report as reports stream in."""
    source = _stream(spark, tables_dir)
    root = work_dir(spark, "stream_train_latest_status")
    streams.train_latest_status(source, f"{root}/latest", f"{root}/checkpoint")
    return streams.current_rows(spark, f"{root}/latest")


def stream_overdue_trains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains not heard from by the time that their last report announced, as reports stream in."""
    source = _stream(spark, tables_dir)
    root = work_dir(spark, "stream_overdue_trains")
    streams.overdue_trains(source, f"{root}/overdue", f"{root}/checkpoint")
    return streams.overdue_alarms(spark, f"{root}/overdue")


def stream_dedup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct report emitted once from the stream."""
    source = _stream(spark, tables_dir)
    root = work_dir(spark, "stream_dedup_reports")
    streams.dedup_reports(source, f"{root}/reports", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/reports").select(*MOVEMENT_COLUMNS)


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running failures of the row checks as reports stream in."""
    source = _stream(spark, tables_dir)
    root = work_dir(spark, "stream_quality_counts")
    streams.quality_counts(source, f"{root}/counts", f"{root}/checkpoint")
    return streams.quality_counts_result(spark, f"{root}/counts")


# --- approximate aggregates and sampling ---------------------------------------------------

DEFAULT_SAMPLE_FRACTION = 0.1
DEFAULT_SAMPLE_SEED = 7


def delay_percentiles_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes late per company."""
    return approx.delay_percentiles_by_company(_movements(spark, tables_dir))


def approx_distinct_trains_per_company_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trains per company and London day."""
    return approx.approx_distinct_trains_per_company_day(_movements(spark, tables_dir))


def approx_top_late_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations holding a large share of all LATE reports."""
    return approx.approx_top_late_locations(_movements(spark, tables_dir))


def stratified_sample_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of a tenth of the reports of every company."""
    return approx.stratified_sample_reports(
        _movements(spark, tables_dir),
        param(spark, "sample_fraction", DEFAULT_SAMPLE_FRACTION),
        param(spark, "sample_seed", DEFAULT_SAMPLE_SEED),
    )


# --- graphs ------------------------------------------------------------------------------


def resolve_train_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every train identity mapped to its final identity through rename chains."""
    return network.resolve_train_renames(_movements(spark, tables_dir))


def location_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of locations linked by consecutive reports."""
    return network.location_network_components(_movements(spark, tables_dir))


def location_importance_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped random-walk importance of locations in the consecutive-report network."""
    return network.location_importance_rank(_movements(spark, tables_dir))


# --- learned models -------------------------------------------------------------------------

# First London day scored by the lateness model; earlier labelled reports train it.
DEFAULT_SPLIT_DAY = date(2023, 10, 15)


def late_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each report from the split day on is LATE, learned from earlier reports."""
    prepare_session(spark)
    return ml.late_risk_model(read_movements(spark, tables_dir), param(spark, "split_day", DEFAULT_SPLIT_DAY))


def location_delay_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations clustered by their hourly lateness profile."""
    return ml.location_delay_clusters(_movements(spark, tables_dir))


def quarantine_invalid_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean staged rows and quarantined rows (with the rules they break); return the quarantine."""
    staged = _staged(spark, tables_dir)
    root = work_dir(spark, "quarantine_invalid_movements")
    ingest.screen_staged(spark, staged, f"{root}/screened")
    added = [T.StructField("failed_checks", T.ArrayType(T.StringType())), T.StructField("outcome", T.StringType())]
    # Clean data leaves no quarantine folder, so the parent folder is read.
    screened = spark.read.schema(T.StructType(staged.schema.fields + added)).parquet(f"{root}/screened")
    return screened.where("outcome = 'quarantine'").drop("outcome")


def company_ppm_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of runs reaching their destination within five minutes, per company and London day."""
    return journeys.company_ppm_by_day(_movements(spark, tables_dir))
