"""What the desk works from: the risk map and the inspection list of the fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import anomaly as A
from gridsight.operators import forecast as FC
from gridsight.operators import load as L
from gridsight.operators import risk as R
from gridsight.operators.operations import global_position
from gridsight.operators.quantiles import exact_percentiles
from gridsight.plans.common import HOURLY_INPUT, current
from gridsight.plans.model_jobs import anomaly_scores, day_scores, detector_inputs, fit_forests, fit_forecast
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import materialize
from gridsight.sources.tables import read_table


def _published(df: DataFrame, name: str, s: Settings, out_dir: str | None) -> DataFrame:
    """Write the day's table for the desk and read it back."""
    path = f"{out_dir or warehouse_dir(df.sparkSession)}/{name}/date={s.scoring_day.isoformat()}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_forecast_hour(load: DataFrame, at) -> DataFrame:
    """Hourly load with a row at `at` for every transformer read that day.

    A transformer without readings in that hour gets a row without load, so that it
    has a forecast too; its temperature is the last one known.
    """
    at = F.lit(at).cast("timestamp_ntz")
    day = load.filter(F.to_date("timestamp_hour") == F.to_date(at))
    silent = (day.groupBy("dt_id").agg(F.max(F.struct("timestamp_hour", "zone"))["zone"].alias("zone"),
                                       F.max(F.col("timestamp_hour") == at).alias("read")).filter("not read"))
    rows = load.unionByName(silent.select("dt_id", "zone", at.alias("timestamp_hour")), allowMissingColumns=True)
    earlier = Window.partitionBy("dt_id").orderBy("timestamp_hour", "zone")
    known = F.coalesce("temp", F.last("temp", ignorenulls=True).over(earlier))
    return rows.withColumn("temp", F.when(F.col("timestamp_hour") == at, known).otherwise(F.col("temp")))


def risk_map(read: DataFrame, forecast: DataFrame, dt_master: DataFrame, s: Settings) -> DataFrame:
    """Band and place of each pair of transformer and zone in `read`, and the worst band of its zone.

    `forecast` has mw_pred and overload_prob for one hour; a pair without one has no band.
    """
    capacity = L.dt_capacities(dt_master).select("dt_id", (F.col("capacity") / F.lit(1000.0)).alias("capacity_mw"))
    banded = (read.join(forecast.select("dt_id", "zone", "mw_pred", "overload_prob"), ["dt_id", "zone"], "left")
              .join(capacity, "dt_id", "left")
              .withColumn("risk_level", R.capacity_band(red=s.red_share, amber=s.amber_share)))
    banded = materialize(R.with_dt_location(banded, dt_master), "risk_map")
    rank = F.array_position(F.array(*map(F.lit, R.BANDS)), F.col("risk_level"))
    worst = banded.groupBy("zone").agg(F.min_by("risk_level", rank).alias("zone_severity"))
    return banded.join(worst, "zone", "left").select(
        "dt_id", "zone", "mw_pred", "capacity_mw", "risk_level", "overload_prob", "lat", "long", "zone_severity")


def model_risk_map(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, zone: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Band, overload share and place of every transformer at the evening hour, from its load model.

    The whole map is written for the desk; `zone` narrows what is returned.
    """
    at = F.make_timestamp_ntz(*[F.lit(x) for x in (*s.scoring_day.timetuple()[:3], s.snapshot_hour, 0, 0)])
    dt_master = read_table(spark, data_dir, "dt_master")
    load = materialize(L.hourly_load(current(spark, data_dir, HOURLY_INPUT)), "hourly_load")
    hourly = L.hourly_features_from_load(with_forecast_hour(load, at), dt_master, s.holidays, s.lags, s.same_hour_days)
    rows = materialize(FC.with_split(FC.complete_rows(hourly, target=None), s.test_start, s.test_end)
                       .withColumn("capacity_mw", F.col("capacity") / F.lit(1000.0)), "forecast_rows")
    forecast = FC.predict(rows.filter(F.col("timestamp_hour") == at), fit_forecast(spark, rows, s))
    read = load.filter(F.to_date("timestamp_hour") == F.lit(s.scoring_day)).select("dt_id", "zone").distinct()
    out = _published(risk_map(read, forecast, dt_master, s), "risk_map", s, out_dir)
    return out.filter(F.col("zone") == zone) if zone else out


LISTED_MEASURES = ["real_units_day", "billed_units_day", "unit_lie_ratio", "night_ratio", "tamper_spikes"]


def ranked(rows: DataFrame) -> DataFrame:
    """The inspection list in its order, largest loss first."""
    return global_position(rows, "est_loss_day", F.asc("meter_id"), F.asc("dt_id")).select(
        "position", "meter_id", "dt_id", "zone", "score", "risk_level", "est_loss_day", "reason", "is_fraud_groundtruth")


def inspection_list(banded: DataFrame, whitelist: DataFrame, s: Settings) -> DataFrame:
    """Flagged meters with loss and reason, without exempt ones, from banded scores with `LISTED_MEASURES`."""
    kept = R.apply_whitelist(R.flagged(banded), whitelist)
    kept = R.with_reason(R.with_loss(kept, s.rupees_per_kwh), s.unit_lie_threshold, s.night_ratio_threshold)
    return ranked(materialize(kept, "flagged"))


def model_inspection_list(spark: SparkSession, data_dir: str, s: Settings = DEFAULT, zone: str | None = None,
                          limit: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Meters to inspect by the detectors' scores, largest loss first, without exempt meters.

    The whole list is written for the desk; `zone` and `limit` narrow what is returned.
    """
    feats, extra = detector_inputs(spark, data_dir, s)
    banded = anomaly_scores(day_scores(spark, feats, extra, s), s, keep=LISTED_MEASURES)
    out = _published(inspection_list(banded, read_table(spark, data_dir, "whitelist"), s), "inspection_list", s, out_dir)
    if zone:
        out = ranked(out.filter(F.col("zone") == zone).drop("position"))
    return out.filter(F.col("position") <= limit) if limit is not None else out


def detector_drift(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """How each detector's cut-off and flagged share move in the days after it was fitted.

    The detectors see only meter-days before the test period.  When a day's cut-off
    leaves the trained one behind, it is time to refit.
    """
    feats, _ = detector_inputs(spark, data_dir, s)
    fitted_on = F.col("date") < F.lit(s.test_start.date())
    forests = fit_forests(spark, feats.filter(fitted_on), s)
    scores = materialize(A.score_meters(feats, forests), "scores")
    q = 1 - s.detector_contamination
    cut = lambda rows, by, name: exact_percentiles(rows, "score", (q,), by=by, names=[name]).drop("scores")
    rows = scores.join(cut(scores.filter(fitted_on), ["dt_id"], "trained_cutoff"), "dt_id", "left")
    days = (rows.groupBy("dt_id", "date")
            .agg(F.count(F.lit(1)).alias("meters"), F.max("trained_cutoff").alias("trained_cutoff"),
                 F.count_if(F.col("score") > F.col("trained_cutoff")).alias("above"))
            .join(cut(scores, ["dt_id", "date"], "day_cutoff"), ["dt_id", "date"], "left"))
    before = F.lag("day_cutoff").over(Window.partitionBy("dt_id").orderBy("date"))
    flagged = F.when(F.col("trained_cutoff").isNotNull(), F.col("above"))
    return days.select("dt_id", "date", "meters", "day_cutoff", "trained_cutoff",
                       (F.col("day_cutoff") - before).alias("cutoff_change"), flagged.alias("flagged"),
                       (flagged / F.col("meters")).alias("flagged_share"))
