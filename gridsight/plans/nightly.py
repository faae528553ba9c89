"""The nightly run: from one delivery of readings to the desk's tables of the day.

The run is a row of steps over published tables.  Each step notes that it is done in the
same revision that puts its results in force.  A run that stops is started again with the
same arguments: it skips what is done, and the step that it stopped in starts over from
tables that this step has not changed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import anomaly as A
from gridsight.operators import forecast as FC
from gridsight.operators import risk as R
from gridsight.operators.readings import split_valid
from gridsight.plans.common import readings
from gridsight.plans.feed_jobs import feed_tables
from gridsight.plans.model_jobs import forecast_results
from gridsight.plans.model_reports import LISTED_MEASURES, inspection_list, risk_map
from gridsight.sources.sinks import materialize
from gridsight.sources.tables import read_table
from gridsight.streaming.incremental import TableSet, first_readings, merged_with_before, refresh_daily, refresh_hourly

FORECASTERS, DETECTORS = "forecast_models", "detector_models"
CHANGES, QUARANTINE = "energy_changes", "quarantine"


def energy_changes(delivery: DataFrame, merged: DataFrame) -> DataFrame:
    """What a delivery changed, by date of reading: rows, new and corrected readings, energy before and after.

    `merged` holds the readings of those dates, each once, with what was stored before (see `merged_with_before`).
    """
    corrected = F.col("_before").isNotNull() & ~F.col("_before.kW").eqNullSafe(F.col("kW"))
    found = merged.groupBy("date").agg(
        F.count_if(F.col("_before").isNull()).alias("new_readings"), F.count_if(corrected).alias("corrected_readings"),
        (F.sum("_before.kW") * 0.25).alias("kwh_before"), (F.sum("kW") * 0.25).alias("kwh_after"))
    rows = delivery.groupBy(F.to_date("timestamp").alias("date")).agg(F.count("*").alias("delivered_rows"))
    return rows.join(found, "date").select("date", "delivered_rows", "new_readings", "corrected_readings", "kwh_before", "kwh_after")


def store_delivery(spark: SparkSession, tables: TableSet, delivery: DataFrame, night: date, done: str) -> None:
    """Merge the delivery into the stored readings and keep its report and its invalid rows under the night."""
    valid, bad = split_valid(delivery)
    valid = materialize(valid, "delivery")
    after = tables.write(merged_with_before(valid.withColumn("date", F.to_date("timestamp")), tables), tables.readings, dealt=True)
    changes = energy_changes(valid, after.rows).withColumnRenamed("date", "reading_date").withColumn("date", F.lit(night))
    tables.switch(spark, after, tables.write(changes, CHANGES), tables.write(bad.withColumn("date", F.lit(night)), QUARANTINE), done=done)


def fit_models(spark: SparkSession, tables: TableSet, s: Settings) -> None:
    """Fit both kinds of models on the stored features and put them in force together."""
    hourly = tables.read(spark, tables.dt_hourly).drop("date")
    train = FC.with_split(FC.complete_rows(hourly), s.test_start, s.test_end).filter(F.col("split") == "train")
    forecasters = FC.fit_forecasters(train, s.forecast_trees, s.forecast_depth, s.forecast_rate, s.forecast_min_leaf, s.forecast_max_leaves)
    detectors = A.fit_detectors(A.impute_features(tables.read(spark, tables.meter_daily)), s.detector_trees, s.detector_subsample, s.seed)
    days = [e.date for e in tables.entries(spark) if e.table == tables.readings]
    fitted_on = f"readings from {min(days)} to {max(days)}"
    tables.switch(spark, tables.write(forecasters, FORECASTERS, note=fitted_on), tables.write(detectors, DETECTORS, note=fitted_on))


def score_day(spark: SparkSession, tables: TableSet, dt_master: DataFrame, s: Settings, done: str) -> None:
    """Apply the models in force to the scoring day's features."""
    day = s.scoring_day
    rows = FC.complete_rows(tables.read(spark, tables.dt_hourly, [day]), target=None).withColumn("capacity_mw", F.col("capacity") / 1000.0)
    forecast = forecast_results(FC.predict(rows, tables.read(spark, FORECASTERS)), dt_master, s)
    daily = tables.read(spark, tables.meter_daily, [day])
    scores = A.score_meters(A.impute_features(daily), tables.read(spark, DETECTORS))
    scored = materialize(scores.join(daily.select(*A.KEY, "zone", "is_fraud_groundtruth", *LISTED_MEASURES), A.KEY, "left"), "scored")
    banded = R.percentile_bands(scored, s.high_quantile, s.medium_quantile).select(
        "meter_id", "dt_id", "zone", "date", "score", "risk_level", "is_fraud_groundtruth", *LISTED_MEASURES)
    tables.switch(spark, tables.write(forecast.withColumn("date", F.lit(day)), "forecast_results"),
                  tables.write(banded, tables.anomaly_scores), done=done)


def brief_desk(spark: SparkSession, tables: TableSet, dt_master: DataFrame, whitelist: DataFrame, s: Settings, done: str) -> None:
    """Publish the day's risk map and inspection list."""
    day = s.scoring_day
    read = tables.read(spark, tables.readings, [day]).select("dt_id", "zone").distinct()
    evening = tables.read(spark, "forecast_results", [day]).filter(F.col("hour") == s.snapshot_hour)
    listed = inspection_list(tables.read(spark, tables.anomaly_scores, [day]), whitelist, s)
    tables.switch(spark, tables.write(risk_map(read, evening, dt_master, s).withColumn("date", F.lit(day)), "risk_map"),
                  tables.write(listed.withColumn("date", F.lit(day)), "inspection_list"), done=done)


def run_night(spark: SparkSession, tables: TableSet, delivery: DataFrame, dt_master: DataFrame, whitelist: DataFrame,
              s: Settings = DEFAULT, reached: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Take up the delivery of `s.night` and bring every table up to date; returns the energy changes by date.

    Needs stored models (`fit_models`).  `reached` is told of each step that ends.  A night
    that is complete is not run again, whatever is delivered under its date.
    """
    def changed() -> list[date]:
        return [r["reading_date"] for r in tables.read(spark, CHANGES, [s.night]).select("reading_date").collect()]

    def refresh(done: str) -> None:
        dates = changed()
        refresh_daily(spark, tables, dates, 0, s, many=True)
        refresh_hourly(spark, tables, dates, 0, dt_master, s)
        tables.switch(spark, done=done)

    steps: dict[str, Callable[[str], None]] = {
        "readings": lambda done: store_delivery(spark, tables, delivery, s.night, done),
        "features": refresh,
        "scores": lambda done: score_day(spark, tables, dt_master, s, done),
        "desk": lambda done: brief_desk(spark, tables, dt_master, whitelist, s, done),
    }
    for name, step in steps.items():
        if not tables.is_done(spark, f"{s.night} {name}"):
            step(f"{s.night} {name}")
            reached(name)
    return (tables.read(spark, CHANGES, [s.night]).drop("date").withColumnRenamed("reading_date", "date"))


def start_tables(spark: SparkSession, tables: TableSet, earlier: DataFrame, dt_master: DataFrame, s: Settings) -> None:
    """Fill empty tables with all earlier readings and their features, and fit the first models."""
    if not tables.is_done(spark, "started"):
        valid, _ = split_valid(earlier)
        dates = first_readings(valid, tables)
        refresh_daily(spark, tables, dates, 0, s, many=True)
        refresh_hourly(spark, tables, dates, 0, dt_master, s, history_days=None)
        fit_models(spark, tables, s)
        tables.switch(spark, done="started")


def run_nightly_update(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Run the night `s.night` over what was received that day, on tables with all that came before."""
    tables = feed_tables(spark, data_dir, "nightly", out_dir)
    feed, dt_master = readings(spark, data_dir), read_table(spark, data_dir, "dt_master")
    received = F.to_date("received_at")
    start_tables(spark, tables, feed.filter(received < F.lit(s.night)), dt_master, s)
    return run_night(spark, tables, feed.filter(received == F.lit(s.night)), dt_master, read_table(spark, data_dir, "whitelist"), s)
