"""Jobs on tomorrow's load: the day-ahead forecast, its warnings, and how past ones came out."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import day_ahead as D
from gridsight.operators import load as L
from gridsight.operators import risk as R
from gridsight.plans.common import HOURLY_INPUT, current
from gridsight.plans.feed_jobs import feed_tables
from gridsight.sources.published import PublishedTables
from gridsight.sources.sinks import materialize
from gridsight.sources.tables import read_table

FORECASTS = "day_ahead_forecasts"


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(L.hourly_load(current(spark, data_dir, HOURLY_INPUT)), "hourly_load")


def store_forecast(tables: PublishedTables, load: DataFrame, dt_master: DataFrame, day: date, s: Settings) -> DataFrame:
    """Forecast `day` from the load before it, store the forecast under that day and read it back."""
    ahead = L.with_capacity_mw(D.forecast_day(load, day, s.holidays), dt_master)
    rows = ahead.withColumn("risk_level", R.capacity_band(red=s.red_share, amber=s.amber_share)).withColumn("date", F.lit(day))
    tables.publish(rows, FORECASTS)
    return stored_forecasts(load.sparkSession, tables, [day])


def stored_forecasts(spark: SparkSession, tables: PublishedTables, days: list[date]) -> DataFrame:
    found = tables.read(spark, FORECASTS, days)
    if found is None:
        raise ValueError(f"no forecast is stored for {days}")
    return found.select("dt_id", "zone", "timestamp_hour", "mw_pred", "capacity_mw", "risk_level")


def forecast_day_ahead(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Load and risk band of every transformer for all hours of the scoring day, from nothing of that day."""
    return store_forecast(feed_tables(spark, data_dir, "forecasts", out_dir), load_history(spark, data_dir),
                          read_table(spark, data_dir, "dt_master"), s.scoring_day, s)


def explain_zone_overloads(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """When each zone's load will exceed its capacity on the scoring day, and how unusual that is, in plain words."""
    load = load_history(spark, data_dir)
    forecast = store_forecast(feed_tables(spark, data_dir, "forecasts", out_dir), load, read_table(spark, data_dir, "dt_master"),
                              s.scoring_day, s)
    return D.zone_overloads(forecast, load, s.scoring_day)


def overload_alert_review(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """How the alerts of the test week, each made a day ahead, compare with the load that followed."""
    tables = feed_tables(spark, data_dir, "forecasts", out_dir)
    load, dt_master = load_history(spark, data_dir), read_table(spark, data_dir, "dt_master")
    first = s.test_start.date()
    days = [first + timedelta(days=k) for k in range((s.test_end.date() - first).days + 1)]
    for day in days:
        store_forecast(tables, load, dt_master, day, s)
    return D.alert_review(stored_forecasts(spark, tables, days), load, s.red_share)
