"""Jobs over transformers: hourly features, load curves, overload bands and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import load as L
from gridsight.operators import risk as R
from gridsight.operators.balance import feeder_balance
from gridsight.plans.common import current, hourly_features, hourly_features_on, reading_dates
from gridsight.schemas import DT_HOURLY_COLUMNS
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import write_json_records, write_partitioned
from gridsight.sources.tables import read_table


def build_dt_hourly(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                    out_path: str | None = None) -> DataFrame:
    """Build and publish the hourly transformer features, partitioned by date; returns the dates built."""
    path = out_path or f"{warehouse_dir(spark)}/dt_hourly"
    feats = hourly_features(spark, data_dir, s).withColumn("date", F.to_date("timestamp_hour"))
    write_partitioned(feats, path)
    own = F.col("date").isin(*reading_dates(spark, data_dir))
    return spark.read.parquet(path).filter(own).select(*DT_HOURLY_COLUMNS)


def dt_rated_capacity(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Nameplate capacity beside the rating from the meters' sanctioned loads."""
    return L.rated_capacity(read_table(spark, data_dir, "dt_master"),
                            read_table(spark, data_dir, "meter_master"))


def dt_load_curve(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """True MW load of every transformer in each slot of the scoring day."""
    cur = current(spark, data_dir, ["dt_id", "kW"], start=s.scoring_day)
    return L.dt_load_curve(cur, s.scoring_day)


def dt_daily_peak(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Daily peak slot load of every transformer and whether it broke capacity."""
    cur = current(spark, data_dir, ["dt_id", "kW"])
    return L.dt_daily_peak(cur, read_table(spark, data_dir, "dt_master"))


def transformer_breach_slots(spark: SparkSession, data_dir: str,
                             s: Settings = DEFAULT) -> DataFrame:
    """Every slot in which a transformer's true load exceeded its capacity."""
    cur = current(spark, data_dir, ["dt_id", "kW"])
    return L.breach_slots(cur, read_table(spark, data_dir, "dt_master"))


def overloaded_dt_hours(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Transformer-hours whose hourly load figure exceeds capacity."""
    cur = current(spark, data_dir, ["dt_id", "zone", "kW", "temp"])
    return L.overloaded_hours(cur, read_table(spark, data_dir, "dt_master"))


def _bands(spark: SparkSession, data_dir: str, s: Settings) -> DataFrame:
    """Scoring-day bands with the same-hour weekly mean standing in for a forecast."""
    hourly = hourly_features_on(spark, data_dir, s.scoring_day, s)
    return R.capacity_risk(hourly, f"rolling_mean_{s.same_hour_days}d", s.red_share,
                           s.amber_share)


def capacity_risk_bands(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Red/Amber/Green band of every transformer-hour of the scoring day."""
    return _bands(spark, data_dir, s)


def risk_snapshot(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The risk map at the evening snapshot hour."""
    return R.risk_snapshot(_bands(spark, data_dir, s), read_table(spark, data_dir, "dt_master"),
                           s.snapshot_hour)


def zone_forecast(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                  zone: str | None = None) -> DataFrame:
    """All hours of the scoring day for the transformers of one zone."""
    return R.zone_forecast(_bands(spark, data_dir, s), read_table(spark, data_dir, "dt_master"),
                           s.drilldown_zone if zone is None else zone)


def zone_risk_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Transformers per band and zone at the snapshot hour."""
    return R.zone_risk(risk_snapshot(spark, data_dir, s))


def zone_severity(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Worst band per zone for the map legend."""
    return R.zone_severity(zone_risk_summary(spark, data_dir, s))


def inspection_route(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The zones to visit first, by number of Red transformers."""
    return R.inspection_route(zone_risk_summary(spark, data_dir, s), s.route_stops)


def export_risk_json(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                     out_path: str | None = None) -> DataFrame:
    """Write the risk snapshot as JSON lines and return the records read back."""
    path = out_path or f"{warehouse_dir(spark)}/risk_map_json"
    write_json_records(risk_snapshot(spark, data_dir, s), path)
    schema = "dt_id string, zone string, risk_level string, lat double, long double, mw_pred double"
    return spark.read.schema(schema).json(path)


def forecast_training_rows(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Complete hourly rows, marked train (before the split) or test."""
    from gridsight.operators.forecast import complete_rows, with_split
    rows = with_split(complete_rows(hourly_features(spark, data_dir, s)), s.test_start, s.test_end)
    return rows.select("dt_id", "zone", "timestamp_hour", "mw", "split")


def naive_backtest_by_dt(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per transformer, the 24-hour naive forecast's error over the test week."""
    from gridsight.operators.evaluate import naive_backtest
    return naive_backtest(hourly_features(spark, data_dir, s), s.test_start, s.test_end)


def feature_baseline_report(spark: SparkSession, data_dir: str,
                            s: Settings = DEFAULT) -> DataFrame:
    """Naive forecast error and billing-rule quality with pass or fail."""
    from gridsight.operators.evaluate import feature_baseline_report as report
    from gridsight.plans.common import daily_features
    return report(hourly_features(spark, data_dir, s), daily_features(spark, data_dir, s),
                  s.test_start, s.unit_lie_threshold, s.naive_mae_target,
                  s.rule_precision_target)


def feeder_energy_balance(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Energy that a transformer delivered per day and its meters did not report."""
    return feeder_balance(current(spark, data_dir, ["dt_id", "kW"]), read_table(spark, data_dir, "dt_energy"),
                          s.slot_hours)
