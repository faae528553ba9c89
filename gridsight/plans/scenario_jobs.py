"""Jobs that plant known faults into the readings and measure what the models catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import anomaly as A
from gridsight.operators import forecast as FC
from gridsight.operators import risk as R
from gridsight.operators import scenarios as SC
from gridsight.operators.load import dt_hourly
from gridsight.operators.meters import DAILY_INPUT, meter_daily
from gridsight.plans.common import current
from gridsight.plans.model_jobs import load_models, model_path, save_models
from gridsight.schemas import READINGS
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import materialize
from gridsight.sources.tables import read_table

READING_COLUMNS = [f.name for f in READINGS.fields]


def assign_scenario_cohorts(spark: SparkSession, data_dir: str,
                            s: Settings = DEFAULT) -> DataFrame:
    """Theft, gap and festival cohort flags for every registered meter."""
    return SC.assign_cohorts(read_table(spark, data_dir, "meter_master"), s.theft_share,
                             s.gap_share, s.festival_share, s.seed)


def _planted(spark: SparkSession, data_dir: str, s: Settings):
    cohorts = assign_scenario_cohorts(spark, data_dir, s)
    overload = SC.choose_transformers(read_table(spark, data_dir, "dt_master"),
                                      s.overload_share, s.seed)
    rows = SC.inject_faults(current(spark, data_dir, READING_COLUMNS, dealt="by meter"), cohorts, overload,
                            holidays=s.holidays, seed=s.seed)
    return rows, cohorts, overload


def inject_fault_patterns(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Current readings with the cohorts' theft, overload, festival, clip and gap patterns."""
    return _planted(spark, data_dir, s)[0]


def planted_fault_recall(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                         out_dir: str | None = None) -> DataFrame:
    """Share of planted faults caught by each check, with false alarms among the rest.

    The planted readings are written once as a table under the checkpoint
    folder (cutting the lineage the two model pipelines share), then:

    - theft, detector: per-transformer isolation forests fitted on every
      planted meter-day; a meter is caught when its score on the scoring day is
      at or above that day's top-share percentile;
    - theft, billing rule: billed-ratio above the threshold on the scoring day;
    - theft, hybrid: either of the two;
    - overload, forecast: a planted transformer is Red in an evening hour
      (18-21) of the scoring day, from boosted models fitted before the test week;
    - overload, breach: its true slot load exceeds capacity on the scoring day;
    - gap: the meter's share of missing readings is at least half the planted share.
    """
    base = out_dir or warehouse_dir(spark)
    rows, cohorts, overload = _planted(spark, data_dir, s)
    planted = materialize(rows, "planted_readings")
    dt_master = read_table(spark, data_dir, "dt_master")
    day = F.lit(s.scoring_day)

    # Theft: detector, rule and both, on the scoring day.
    daily = meter_daily(planted.select(*DAILY_INPUT), night_hours=s.night_hours_feature,
                        low_kw=s.low_load_kw, longer_than=s.low_run_longer_than,
                        prefix_length=s.peer_prefix_length, theft_prefix=s.theft_prefix,
                        stage=lambda d: materialize(d, "planted_daily_measures"))
    daily = materialize(daily, "planted_daily")
    feats = A.impute_features(daily)
    trees = load_models(spark, save_models(
        A.fit_detectors(feats, s.detector_trees, s.detector_subsample, s.seed),
        model_path(spark, "planted_detector", base)))
    scores = materialize(A.score_meters(feats.filter(F.col("date") == day), trees), "planted_scores")
    q = s.top_share_quantile
    cut = R.score_cutoffs(scores, (q,)).select("date", F.col(f"p{int(round(q * 100))}")
                                                .alias("_cut"))
    meters = (scores.join(cut, "date", "left")
              .join(daily.filter(F.col("date") == day).select(*A.KEY, "unit_lie_ratio"),
                    A.KEY, "left")
              .groupBy("meter_id")
              .agg(F.max(F.coalesce(F.col("score") >= F.col("_cut"), F.lit(False)))
                   .alias("detector"),
                   F.max(F.coalesce(F.col("unit_lie_ratio") > s.unit_lie_threshold,
                                    F.lit(False))).alias("rule"))
              .join(cohorts.select("meter_id", "theft"), "meter_id", "left")
              .withColumn("theft", F.coalesce("theft", F.lit(False))))
    theft = meters.select(
        F.col("theft").alias("planted"),
        F.struct(F.lit("theft").alias("fault"), F.lit("detector").alias("check"),
                 F.col("detector").alias("caught")).alias("a"),
        F.struct(F.lit("theft").alias("fault"), F.lit("billing_rule").alias("check"),
                 F.col("rule").alias("caught")).alias("b"),
        F.struct(F.lit("theft").alias("fault"), F.lit("hybrid").alias("check"),
                 (F.col("detector") | F.col("rule")).alias("caught")).alias("c"))
    theft = theft.select("planted", F.explode(F.array("a", "b", "c")).alias("x")).select(
        "x.fault", "x.check", "planted", "x.caught")

    # Overload: forecast band and true breach on the scoring day.
    hourly = dt_hourly(planted.select("dt_id", "zone", "timestamp", "kW", "temp"), dt_master,
                       holidays=s.holidays, lags=s.lags, days=s.same_hour_days)
    fc_rows = (FC.with_split(FC.complete_rows(hourly), s.test_start, s.test_end)
               .withColumn("capacity_mw", F.col("capacity") / F.lit(1000.0)))
    fc_rows = materialize(fc_rows, "planted_hourly")
    models = load_models(spark, save_models(
        FC.fit_forecasters(fc_rows.filter(F.col("split") == "train"), s.forecast_trees,
                           s.forecast_depth, s.forecast_rate, s.forecast_min_leaf,
                           s.forecast_max_leaves),
        model_path(spark, "planted_forecast", base)))
    lo = F.lit(s.scoring_day).cast("timestamp_ntz")
    in_day = (F.col("timestamp_hour") >= lo) & (F.col("timestamp_hour") < lo + F.expr(
        "INTERVAL 1 DAY"))
    preds = FC.predict(fc_rows.filter(in_day), models)
    evening = (F.hour("timestamp_hour") >= 18) & (F.hour("timestamp_hour") < 22)
    red = (preds.filter(evening)
           .withColumn("_band", R.capacity_band("mw_pred", "capacity_mw", s.red_share,
                                                s.amber_share))
           .groupBy("dt_id").agg(F.max(F.col("_band") == "Red").alias("forecast")))
    slot = (planted.filter(F.to_date("timestamp") == day)
            .groupBy("dt_id", "timestamp").agg((F.sum("kW") / F.lit(1000.0)).alias("mw")))
    caps = dt_master.groupBy("dt_id").agg((F.max("capacity_kW") / F.lit(1000.0)).alias("cap"))
    breach = (slot.join(caps, "dt_id", "left").groupBy("dt_id")
              .agg(F.max(F.coalesce(F.col("mw") > F.col("cap"), F.lit(False))).alias("breach")))
    dts = (caps.select("dt_id").join(red, "dt_id", "left").join(breach, "dt_id", "left")
           .join(overload.select("dt_id", F.lit(True).alias("planted")), "dt_id", "left"))
    over = dts.select(
        F.coalesce("planted", F.lit(False)).alias("planted"),
        F.explode(F.array(
            F.struct(F.lit("overload").alias("fault"), F.lit("forecast_red").alias("check"),
                     F.coalesce("forecast", F.lit(False)).alias("caught")),
            F.struct(F.lit("overload").alias("fault"), F.lit("breach").alias("check"),
                     F.coalesce("breach", F.lit(False)).alias("caught")))).alias("x")
    ).select("x.fault", "x.check", "planted", "x.caught")

    # Gaps: share of missing readings per meter.
    missing = (planted.groupBy("meter_id")
               .agg(F.avg(F.col("kW").isNull().cast("double")).alias("_share"))
               .join(cohorts.select("meter_id", "gap"), "meter_id", "left"))
    gaps = missing.select(F.lit("gap").alias("fault"), F.lit("missing_share").alias("check"),
                          F.coalesce("gap", F.lit(False)).alias("planted"),
                          (F.col("_share") >= F.lit(0.1)).alias("caught"))

    every = theft.unionByName(over).unionByName(gaps)
    return (every.groupBy("fault", "check")
            .agg(F.count_if("planted").alias("planted"),
                 F.count_if(F.col("planted") & F.col("caught")).alias("caught"),
                 F.count_if(~F.col("planted") & F.col("caught")).alias("false_alarms"),
                 F.count(F.lit(1)).alias("units"))
            .withColumn("recall", F.try_divide(F.col("caught").cast("double"),
                                               F.nullif(F.col("planted"), F.lit(0)))))
