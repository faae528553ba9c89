"""Shared building blocks of the jobs: scans trimmed to the columns a job needs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators.load import dt_hourly
from gridsight.operators.meters import DAILY_INPUT, day_range, meter_daily
from gridsight.operators.readings import KEY, current_readings
from gridsight.schemas import READINGS
from gridsight.sources.sinks import materialize
from gridsight.sources.tables import read_table
from gridsight.streaming.incremental import STORED_COLUMNS, TableSet


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def reading_dates(spark: SparkSession, data_dir: str) -> list:
    """The dates that the readings cover; as many as the calendar has."""
    days = readings(spark, data_dir).select(F.to_date("timestamp").alias("date")).distinct()
    return sorted(r[0] for r in days.collect() if r[0] is not None)


def stored_readings(spark: SparkSession, start=None, end=None) -> DataFrame | None:
    """Clean current readings of the dates from `start` to `end`, if the session names published ones.

    The setting `gridsight.readings` names the folder that `ingest_batch` or the nightly
    run publishes to.  Only the folders of these dates are listed and read.
    """
    base = spark.conf.get("gridsight.readings", None)
    if not base:
        return None
    tables, days = TableSet(base), None
    if start is not None:
        first, last = (date(*x.timetuple()[:3]) for x in (start, end or start))
        days = [e.date for e in tables.entries(spark) if e.table == tables.readings and first <= e.date <= last]
    found = tables.read(spark, tables.readings, days)
    return spark.createDataFrame([], READINGS) if found is None else found.select(*STORED_COLUMNS)


def current(spark: SparkSession, data_dir: str, columns, start=None, end=None, dealt: str | None = None) -> DataFrame:
    """Current readings restricted to `columns` (and optionally a time range).

    The range filter is applied to the raw scan, before de-duplication, so it
    reaches the Parquet reader; every version of a reading shares its timestamp,
    so filtering first never changes which version is current.  Published readings
    (see `stored_readings`) are current already and need no shuffle.  `dealt` is
    that of `current_readings`.
    """
    cols = list(dict.fromkeys([*columns, "meter_id", "timestamp", "received_at"]))
    stored = stored_readings(spark, start, end)
    if stored is not None:
        stored = stored.select(*KEY, *[c for c in cols if c not in KEY])
        return stored if start is None else day_range(stored, start, end)
    raw = readings(spark, data_dir).select(*cols)
    if start is not None:
        raw = day_range(raw, start, end)
    return current_readings(raw, dealt=dealt)


def daily_features(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                   day=None, keep_extra: bool = False) -> DataFrame:
    """Meter-day features, for every date or only `day`.

    Every daily measure, run count and peer statistic of a date depends only
    on that date's readings, so a one-day request scans one day.  The daily
    measures are written once under the checkpoint folder before the peer
    statistics are taken from them and joined back.
    """
    cur = current(spark, data_dir, DAILY_INPUT, start=day, dealt="by meter-day")
    return meter_daily(cur, night_hours=s.night_hours_feature, low_kw=s.low_load_kw,
                       longer_than=s.low_run_longer_than, prefix_length=s.peer_prefix_length,
                       theft_prefix=s.theft_prefix, keep_extra=keep_extra,
                       stage=lambda d: materialize(d, "meter_daily_measures"))


HOURLY_INPUT = ["dt_id", "zone", "timestamp", "kW", "temp"]


def hourly_features(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The hourly transformer feature table over the whole history.

    Row lags need every earlier hour of a transformer, so no date filter is
    applied before the windows.  The readings are dealt by meter-day before their
    current versions are picked, as the scan would otherwise sort all it reads.
    """
    cur = current(spark, data_dir, HOURLY_INPUT, dealt="by meter-day")
    dt_master = read_table(spark, data_dir, "dt_master")
    return dt_hourly(cur, dt_master, holidays=s.holidays, lags=s.lags, days=s.same_hour_days)


def hourly_features_on(spark: SparkSession, data_dir: str, day, s: Settings = DEFAULT,
                       lags: bool = False) -> DataFrame:
    """Hourly features restricted to one day.

    Without lags only the same-hour statistics need history, and those reach
    back `same_hour_days` days: the scan is limited to that span.
    """
    if lags:
        hourly = hourly_features(spark, data_dir, s)
    else:
        cur = current(spark, data_dir, HOURLY_INPUT, start=day - timedelta(days=s.same_hour_days), end=day + timedelta(days=1),
                      dealt="by meter-day")
        dt_master = read_table(spark, data_dir, "dt_master")
        hourly = dt_hourly(cur, dt_master, holidays=s.holidays, lags=(), days=s.same_hour_days)
    lo = F.lit(day).cast("timestamp_ntz")
    return hourly.filter((F.col("timestamp_hour") >= lo)
                         & (F.col("timestamp_hour") < lo + F.expr("INTERVAL 1 DAY")))
