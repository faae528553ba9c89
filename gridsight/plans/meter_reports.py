"""Jobs over meters: the daily feature table and the meter reports built on it.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; jobs that publish a table also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import meters as M
from gridsight.operators import risk as R
from gridsight.operators.outages import dead_spells, with_dark_neighbours
from gridsight.operators.readings import current_readings
from gridsight.plans.common import current, daily_features, reading_dates, readings
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import materialize, write_partitioned
from gridsight.sources.tables import read_table


def build_meter_daily(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                      out_path: str | None = None) -> DataFrame:
    """Build and publish the daily meter features, partitioned by date; returns the dates built."""
    path = out_path or f"{warehouse_dir(spark)}/meter_daily"
    write_partitioned(daily_features(spark, data_dir, s), path)
    own = F.col("date").isin(*reading_dates(spark, data_dir))
    return spark.read.parquet(path).filter(own).select(*M.METER_DAILY_COLUMNS)


def daily_loss_ranking(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Top meters by money lost on the scoring day, with rule flag and reason."""
    day = daily_features(spark, data_dir, s, day=s.scoring_day)
    return R.loss_ranking(day, s.unit_lie_threshold, s.night_ratio_threshold,
                          s.rupees_per_kwh, s.triage_limit)


def zone_daily_loss(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Money lost to under-billing per zone and day, with flagged meter-days."""
    return R.zone_daily_loss(daily_features(spark, data_dir, s), s.unit_lie_threshold,
                             s.rupees_per_kwh)


def meter_night_share(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Night-hours share of each meter's consumption over the whole period."""
    cur = current(spark, data_dir, ["kW"])
    return M.night_share(cur, s.night_hours_check, s.theft_prefix)


def meter_period_energy(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Energy used by each meter over the period against its bill."""
    cur = current(spark, data_dir, ["kW", "billed_monthly_units"])
    return M.period_energy(cur, s.slot_hours)


def _smallest_meter(spark: SparkSession, data_dir: str) -> str | None:
    row = readings(spark, data_dir).agg(F.min("meter_id")).first()
    return row[0] if row else None


def meter_load_curve(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                     meter_id: str | None = None) -> DataFrame:
    """The scoring day's load curve of one meter (default: the smallest id)."""
    meter_id = meter_id if meter_id is not None else _smallest_meter(spark, data_dir)
    cur = current(spark, data_dir, ["kW", "tamper_type"], start=s.scoring_day)
    return M.meter_curve(cur, meter_id, s.scoring_day)


def meter_history(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                  meter_id: str | None = None) -> DataFrame:
    """One meter's readings over the investigation period (default: the smallest id)."""
    meter_id = meter_id if meter_id is not None else _smallest_meter(spark, data_dir)
    cur = current(spark, data_dir, ["kW", "voltage", "tamper_type"],
                  start=s.history_start, end=s.history_end)
    return M.meter_history(cur, meter_id, s.history_start, s.history_end)


def tamper_events(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Every tamper event with the load and voltage at the time."""
    cur = current(spark, data_dir, ["dt_id", "zone", "tamper_type", "kW", "voltage"])
    return M.tamper_events(cur)


def enrich_readings(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Current readings with the meter master's attributes attached."""
    cur = current(spark, data_dir, ["kW", "voltage", "tamper_type", "temp", "is_holiday"])
    return M.enrich_readings(cur, read_table(spark, data_dir, "meter_master"))


def meter_sample(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Repeatable sample of meters, decided by seeded hash of the id alone."""
    return M.sample_meters(read_table(spark, data_dir, "meter_master"), s.sample_fraction, s.seed)


def cohort_day_curves(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Scoring-day load curves of a seeded sample of meters."""
    cur = current(spark, data_dir, ["kW"], start=s.scoring_day)
    return M.cohort_curves(cur, s.scoring_day, s.cohort_meters, s.seed)


def find_meters(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                text: str | None = None) -> DataFrame:
    """Meter id search with the fall-back to the smallest id."""
    return M.find_meters(read_table(spark, data_dir, "meter_master"),
                         s.search_text if text is None else text)


def meters_on_transformers(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                           dt_ids=None) -> DataFrame:
    """Meters attached to the given transformers."""
    from gridsight.operators.load import meters_on
    return meters_on(read_table(spark, data_dir, "meter_master"),
                     s.target_dts if dt_ids is None else dt_ids)


def detector_features(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The imputed meter-day feature matrix the theft detectors use."""
    from gridsight.operators.anomaly import impute_features
    return impute_features(daily_features(spark, data_dir, s))


def current_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the current readings (used by exports and checks)."""
    return current_readings(readings(spark, data_dir))


def dead_meter_spells(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Long spells without load, with the share of neighbours dark too: outage or bypassed meter."""
    cur = materialize(current(spark, data_dir, ["dt_id", "kW"]), "slot_readings")
    spells = materialize(dead_spells(cur, s.low_load_kw, s.low_run_longer_than), "dead_spells")
    return with_dark_neighbours(spells, cur, s.low_load_kw)
