"""Jobs that fit, store, load and apply the per-transformer models.

Fitted models are written to a model table (one row per transformer and kind)
and read back before they are applied, so a model is fitted once per run and a
lost executor never forces a refit of everything downstream.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import anomaly as A
from gridsight.operators import evaluate as E
from gridsight.operators import forecast as FC
from gridsight.operators import risk as R
from gridsight.operators.operations import feedback_labels
from gridsight.plans.common import daily_features, hourly_features
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import materialize, read_or_none
from gridsight.sources.tables import read_table


# --- model store ------------------------------------------------------------------

def model_path(spark: SparkSession, kind: str, base: str | None = None) -> str:
    """Folder of a model kind; each fit adds a `version=...` folder below it."""
    return f"{base or warehouse_dir(spark)}/models/{kind}"


def save_models(models: DataFrame, path: str) -> str:
    """Write a new version of a model table under `path` and return its folder.

    Versions are never overwritten, so a plan still reading an older version is
    unaffected by a new fit.
    """
    version = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    out = f"{path}/version={version}"
    models.write.mode("errorifexists").parquet(out)
    return out


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of a model table (or the exact version folder given)."""
    if "/version=" in path:
        return spark.read.parquet(path)
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.filter(F.col("version") == F.lit(latest)).drop("version")


# --- forecasting -------------------------------------------------------------------

def forecast_rows(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                  hourly: DataFrame | None = None) -> DataFrame:
    """Hourly rows with all model features, their split and capacity in MW.

    An hour without a load is kept: it can still be forecast.  `hourly` is the
    hourly feature table, if the caller has it already.
    """
    hourly = hourly if hourly is not None else hourly_features(spark, data_dir, s)
    rows = FC.with_split(FC.complete_rows(hourly, target=None), s.test_start, s.test_end)
    return materialize(rows.withColumn("capacity_mw", F.col("capacity") / F.lit(1000.0)),
                       "forecast_rows")


def fit_forecast(spark, rows, s: Settings, path: str | None = None) -> DataFrame:
    """Fit one load model per transformer on the training rows and store it."""
    models = FC.fit_forecasters(rows.filter(F.col("split") == "train"), s.forecast_trees,
                                s.forecast_depth, s.forecast_rate, s.forecast_min_leaf,
                                s.forecast_max_leaves)
    return load_models(spark, save_models(models, path or model_path(spark, "forecast")))


def fit_load_forecasters(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                         path: str | None = None) -> DataFrame:
    """Fit and store one boosted load model per transformer; returns a summary."""
    models = fit_forecast(spark, forecast_rows(spark, data_dir, s), s, path)
    return models.select("dt_id", "n_train", F.size("value").alias("trees"),
                         F.aggregate(F.transform("value", lambda v: F.size(v)), F.lit(0),
                                     lambda a, b: a + b).alias("nodes"),
                         "base")


def _day_predictions(spark, rows: DataFrame, s: Settings, models=None) -> DataFrame:
    models = models if models is not None else fit_forecast(spark, rows, s, None)
    lo = F.lit(s.scoring_day).cast("timestamp_ntz")
    day = rows.filter((F.col("timestamp_hour") >= lo)
                      & (F.col("timestamp_hour") < lo + F.expr("INTERVAL 1 DAY")))
    return FC.predict(day, models)


def forecast_results(preds: DataFrame, dt_master: DataFrame, s: Settings) -> DataFrame:
    banded = preds.withColumn("risk_level", R.capacity_band("mw_pred", "capacity_mw",
                                                            s.red_share, s.amber_share))
    return (R.with_dt_location(banded, dt_master)
            .select("dt_id", "zone", "lat", "long", F.hour("timestamp_hour").alias("hour"),
                    "timestamp_hour", "mw_pred", F.col("capacity_mw").alias("capacity"),
                    "risk_level", "overload_prob"))


def forecast_dt_risk(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One-step hourly forecast of the scoring day with band, overload share and location."""
    return forecast_results(_day_predictions(spark, forecast_rows(spark, data_dir, s), s),
                            read_table(spark, data_dir, "dt_master"), s)


def overload_probability(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Share of cumulative boosting stages above capacity, per forecast transformer-hour."""
    return _day_predictions(spark, forecast_rows(spark, data_dir, s), s).select(
        "dt_id", "zone", "timestamp_hour", F.hour("timestamp_hour").alias("hour"), "mw_pred",
        "capacity_mw", "overload_prob")


def backtest(preds: DataFrame) -> DataFrame:
    """Per transformer and overall: model and naive MAE/MAPE, and the MAE gain in percent."""
    err = lambda p: [F.abs(F.col("mw") - F.col(p)),
                     F.when(F.col("mw") != 0, F.abs(F.col("mw") - F.col(p)) / F.col("mw") * 100)]
    m_ae, m_ape = err("mw_pred")
    n_ae, n_ape = err("mw_lag24")
    per_dt = (preds.filter(F.col("mw_pred").isNotNull())
              .groupBy("dt_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg(m_ae).alias("mae"),
                   F.avg(m_ape).alias("mape"), F.avg(n_ae).alias("naive_mae"),
                   F.avg(n_ape).alias("naive_mape")))
    overall = per_dt.agg(F.lit("ALL").alias("dt_id"),
                         F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                         F.avg("mae").alias("mae"), F.avg("mape").alias("mape"),
                         F.avg("naive_mae").alias("naive_mae"),
                         F.avg("naive_mape").alias("naive_mape"))
    gain = F.try_divide(F.col("naive_mae") - F.col("mae"), F.nullif("naive_mae", F.lit(0.0))) * 100
    return per_dt.unionByName(overall).withColumn("gain_pct", gain)


def forecast_backtest(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Model against the 24-hour naive forecast over the test week."""
    rows = forecast_rows(spark, data_dir, s)
    models = fit_forecast(spark, rows, s, None)
    return backtest(FC.predict(rows.filter(F.col("split") == "test"), models))


# --- theft detection ---------------------------------------------------------------

def detector_inputs(spark: SparkSession, data_dir: str,
                    s: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Imputed features of every meter-day, with zone and label kept alongside."""
    daily = materialize(daily_features(spark, data_dir, s), "meter_daily")
    feats = A.impute_features(daily)
    extra = daily.select(*A.KEY, "zone", "unit_lie_ratio", "night_ratio", "real_units_day",
                         "billed_units_day", "tamper_spikes", "is_fraud_groundtruth")
    return feats, extra


def fit_forests(spark, feats: DataFrame, s: Settings, path: str | None = None) -> DataFrame:
    """Fit one isolation forest per transformer and store it."""
    fitted = A.fit_detectors(feats, s.detector_trees, s.detector_subsample, s.seed)
    return load_models(spark, save_models(fitted, (path or model_path(spark, "detector")) + "_trees"))


def _fit_and_score(spark, feats: DataFrame, s: Settings,
                   path: str | None) -> tuple[DataFrame, DataFrame]:
    """Fit forests, score the training rows for each forest's cut-off, store both.

    Returns the stored models and the scores, written once for all that follows.
    """
    path = path or model_path(spark, "detector")
    trees = fit_forests(spark, feats, s, path)
    scores = materialize(A.score_meters(feats, trees), "training_scores")
    cutoffs = A.training_cutoffs(scores, s.detector_contamination)
    return load_models(spark, save_models(trees.join(cutoffs, "dt_id", "left"), path)), scores


def _fit_detect(spark, feats: DataFrame, s: Settings, path: str | None) -> DataFrame:
    return _fit_and_score(spark, feats, s, path)[0]


def fit_theft_detectors(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                        path: str | None = None) -> DataFrame:
    """Fit and store one isolation forest per transformer with its training cut-off."""
    feats, _ = detector_inputs(spark, data_dir, s)
    models = _fit_detect(spark, feats, s, path)
    return models.select("dt_id", "n_train", "subsample", F.size("feature").alias("trees"),
                         "cutoff")


def _scored(spark, data_dir, s: Settings) -> DataFrame:
    """Scores of all meter-days, flagged by their forest's own cut-off."""
    feats, extra = detector_inputs(spark, data_dir, s)
    models, scores = _fit_and_score(spark, feats, s, None)
    flagged = A.with_outlier_flag(scores, models.select("dt_id", "cutoff"))
    return flagged.join(extra, A.KEY, "left")


def day_scores(spark, feats: DataFrame, extra: DataFrame, s: Settings, forests=None) -> DataFrame:
    """Scores of the scoring day with the meters' measures.

    Only that day is scored: the forests' own cut-offs, which take the scores of the
    whole history, are not needed here.
    """
    forests = forests if forests is not None else fit_forests(spark, feats, s)
    scores = A.score_meters(feats.filter(F.col("date") == F.lit(s.scoring_day)),
                            forests.select(*[f.name for f in A.MODEL_SCHEMA.fields]))
    return scores.join(extra, A.KEY, "left")


def anomaly_scores(scored_day: DataFrame, s: Settings, keep=()) -> DataFrame:
    """Scores banded by day-wide percentiles; `keep` names further columns to return.

    The scores are written once before banding: the cut-offs and the join back
    read them again, and recomputing them would rerun the forests.
    """
    scored_day = materialize(scored_day, "scored")
    banded = R.percentile_bands(scored_day, s.high_quantile, s.medium_quantile)
    return banded.select("meter_id", "dt_id", "zone", "date", "score", "risk_level",
                         "is_fraud_groundtruth", *keep)


def score_meter_anomalies(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Detector score of every meter on the scoring day, banded by day-wide percentiles."""
    return anomaly_scores(day_scores(spark, *detector_inputs(spark, data_dir, s), s), s)


def outlier_flags(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Meter-days beyond their transformer detector's own training cut-off."""
    return _scored(spark, data_dir, s).select("meter_id", "dt_id", "date", "score", "cutoff",
                                              "is_pred_anomaly")


def hybrid_theft_flags(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Detector flag OR billing-rule flag per meter-day, beside the label."""
    rows = R.with_rule_flag(_scored(spark, data_dir, s), s.unit_lie_threshold)
    return rows.select(
        "meter_id", "dt_id", "date", "score", F.col("is_pred_anomaly").alias("detector_flag"),
        (F.col("rule_flag") == 1).alias("rule_flag"),
        (F.col("is_pred_anomaly") | (F.col("rule_flag") == 1)).alias("hybrid_flag"),
        "is_fraud_groundtruth")


def hybrid_comparison(flags: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the detector, rule and hybrid flags against labels.

    One pass over the flags counts all three; the single result row is then
    spread into one row per flag.
    """
    actual = F.coalesce(F.col("is_fraud_groundtruth") == 1, F.lit(False))
    names = ("detector_flag", "rule_flag", "hybrid_flag")
    counts = []
    for c in names:
        p = F.coalesce(F.col(c), F.lit(False))
        counts += [F.count_if(actual & p).alias(f"{c}_tp"),
                   F.count_if(~actual & p).alias(f"{c}_fp"),
                   F.count_if(actual & ~p).alias(f"{c}_fn")]
    one = flags.agg(*counts)
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(f"{c}_tp").alias("tp"),
                 F.col(f"{c}_fp").alias("fp"), F.col(f"{c}_fn").alias("fn")) for c in names]))
        .alias("r")).select("r.*")
    return E.with_scores(rows)


def hybrid_flag_quality(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Precision, recall and F1 of the detector, rule and hybrid flags over all meter-days."""
    return hybrid_comparison(hybrid_theft_flags(spark, data_dir, s))


def detector_evaluation(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Top-share precision, recall and F1 of the detector, and the theft meters' bands."""
    return evaluate_detector(spark, *detector_inputs(spark, data_dir, s), s)


def evaluate_detector(spark, feats: DataFrame, extra: DataFrame, s: Settings) -> DataFrame:
    day = anomaly_scores(day_scores(spark, feats, extra, s), s).cache()
    q = s.top_share_quantile
    cut = R.score_cutoffs(day, (q,)).select(F.col(f"p{int(round(q * 100))}").alias("cutoff"))
    # Single-row cut-off table attached by a constant key.
    rows = day.withColumn("_k", F.lit(0)).join(cut.withColumn("_k", F.lit(0)), "_k", "left")
    report = E.classification_report(rows, F.col("is_fraud_groundtruth") == 1,
                                      F.col("score") >= F.col("cutoff"))
    bands = day.filter(F.col("is_fraud_groundtruth") == 1).agg(
        F.count(F.lit(1)).alias("theft_total"),
        F.count_if(F.col("risk_level") == "High").alias("theft_high"),
        F.count_if(F.col("risk_level") == "Medium").alias("theft_medium"),
        F.count_if(F.col("risk_level") == "Low").alias("theft_low"))
    cut1 = cut.agg(F.max("cutoff").alias("cutoff"))
    k = lambda d: d.withColumn("_k", F.lit(0))
    return k(cut1).join(k(report), "_k").join(k(bands), "_k").drop("_k")


def retrain_with_feedback(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Refit the detectors, then pick the F1-best cut-off against verdict-corrected labels."""
    scored = day_scores(spark, *detector_inputs(spark, data_dir, s), s)
    scored = materialize(scored, "scored")
    labels = feedback_labels(scored.select("meter_id").distinct(),
                             read_table(spark, data_dir, "feedback"), s.theft_prefix)
    rows = scored.join(labels.select("meter_id", "label"), "meter_id", "left")
    return E.best_cutoff(rows, "score", "label").select("date", "cutoff", "tp", "fp", "fn", "f1")


# --- model table round trip and nightly scoring --------------------------------------

def save_and_load_models(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Store both model kinds, load them back, and check the loaded models score the same."""
    rows = forecast_rows(spark, data_dir, s)
    fitted = FC.fit_forecasters(rows.filter(F.col("split") == "train"), s.forecast_trees,
                                s.forecast_depth, s.forecast_rate, s.forecast_min_leaf,
                                s.forecast_max_leaves).cache()
    loaded = load_models(spark, save_models(fitted, model_path(spark, "forecast_roundtrip")))
    test = rows.filter(F.col("split") == "test")
    a = FC.predict(test, fitted).select("dt_id", "timestamp_hour", F.col("mw_pred").alias("a"))
    b = FC.predict(test, loaded).select("dt_id", "timestamp_hour", F.col("mw_pred").alias("b"))
    fc = (a.join(b, ["dt_id", "timestamp_hour"], "full")
          .groupBy("dt_id").agg(F.count(F.lit(1)).alias("rows_scored"),
                                F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff"))
          .select(F.lit("forecast").alias("kind"), "*"))
    feats, _ = detector_inputs(spark, data_dir, s)
    det_path = model_path(spark, "detector_roundtrip")
    det = _fit_detect(spark, feats, s, det_path).cache()
    day = feats.filter(F.col("date") == F.lit(s.scoring_day))
    trees = [f.name for f in A.MODEL_SCHEMA.fields]
    sa = A.score_meters(day, det.select(*trees)).select(*A.KEY, F.col("score").alias("a"))
    sb = A.score_meters(day, load_models(spark, det_path).select(*trees)).select(
        *A.KEY, F.col("score").alias("b"))
    dc = (sa.join(sb, A.KEY, "full")
          .groupBy("dt_id").agg(F.count(F.lit(1)).alias("rows_scored"),
                                F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff"))
          .select(F.lit("detector").alias("kind"), "*"))
    return fc.unionByName(dc)


def nightly_scoring_from_saved_models(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                                      out_dir: str | None = None) -> DataFrame:
    """Score the newest day from stored models, without refitting.

    The latest version of each model kind is the one in force; models are fitted and
    stored only when none exist yet (first run).  Writes the
    day's forecast results and anomaly scores; returns the anomaly scores.
    """
    base = out_dir or warehouse_dir(spark)
    fpath, dpath = model_path(spark, "forecast", base), model_path(spark, "detector", base)
    rows, (feats, extra) = forecast_rows(spark, data_dir, s), detector_inputs(spark, data_dir, s)
    if read_or_none(spark, fpath) is None:
        fit_forecast(spark, rows, s, fpath)
    if read_or_none(spark, dpath) is None:
        _fit_detect(spark, feats, s, dpath)
    f_models, d_models = load_models(spark, fpath), load_models(spark, dpath)
    day = s.scoring_day.isoformat()
    forecast = forecast_results(_day_predictions(spark, rows, s, f_models),
                                read_table(spark, data_dir, "dt_master"), s)
    forecast.write.mode("overwrite").parquet(f"{base}/forecast_results/date={day}")
    scores = anomaly_scores(day_scores(spark, feats, extra, s, d_models), s)
    scores.write.mode("overwrite").parquet(f"{base}/anomaly_scores/date={day}")
    return spark.read.parquet(f"{base}/anomaly_scores/date={day}")


def model_quality_gates(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Pass or fail per project target: naive error, rule precision, forecast gain,
    planted overload Red at the check hour, detector F1."""
    hourly = materialize(hourly_features(spark, data_dir, s), "dt_hourly")
    feats, daily = detector_inputs(spark, data_dir, s)
    naive = E.pooled_errors(hourly, s.test_start).select(
        F.lit("naive_mae").alias("gate"), F.col("mae").alias("value"),
        F.lit(s.naive_mae_target).alias("target"), (F.col("mae") < s.naive_mae_target)
        .alias("passed"))
    rule = E.classification_report(daily, F.col("is_fraud_groundtruth") == 1,
                                   F.col("unit_lie_ratio") > s.unit_lie_threshold).select(
        F.lit("rule_precision").alias("gate"), F.col("precision").alias("value"),
        F.lit(s.rule_precision_target).alias("target"),
        (F.col("precision") > s.rule_precision_target).alias("passed"))
    rows = forecast_rows(spark, data_dir, s, hourly)
    preds = FC.predict(rows.filter(F.col("split") == "test"),
                       fit_forecast(spark, rows, s, None)).cache()
    bt = backtest(preds).filter(F.col("dt_id") == "ALL").select(
        F.lit("forecast_gain_pct").alias("gate"), F.col("gain_pct").alias("value"),
        F.lit(s.forecast_gain_target).alias("target"),
        (F.col("gain_pct") > s.forecast_gain_target).alias("passed"))
    lo = F.lit(s.scoring_day).cast("timestamp_ntz")
    day = preds.filter((F.col("timestamp_hour") >= lo)
                       & (F.col("timestamp_hour") < lo + F.expr("INTERVAL 1 DAY")))
    red = forecast_results(day, read_table(spark, data_dir, "dt_master"), s).filter(
        (F.col("dt_id") == s.overload_check_dt) & (F.col("hour") == s.overload_check_hour))
    red = red.agg(F.max((F.col("risk_level") == "Red").cast("double")).alias("value")).select(
        F.lit("planted_overload_red").alias("gate"), "value", F.lit(1.0).alias("target"),
        F.coalesce(F.col("value") == 1.0, F.lit(False)).alias("passed"))
    det = evaluate_detector(spark, feats, daily, s).select(
        F.lit("detector_f1").alias("gate"), F.col("f1").alias("value"),
        F.lit(s.detector_f1_target).alias("target"),
        (F.col("f1") > s.detector_f1_target).alias("passed"))
    out = naive
    for part in (rule, bt, red, det):
        out = out.unionByName(part)
    return out.select("gate", F.col("value").cast("double"), F.col("target").cast("double"),
                      "passed")
