"""Jobs that band meters by anomaly score and turn the bands into inspection work.

Until detectors are fitted, the peer z-score of a meter-day's energy stands in
for the detector's score: it is the project's simplest signal of a meter
drawing unlike its peers, and it keeps these reports checkable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import evaluate as E
from gridsight.operators import risk as R
from gridsight.operators.operations import feedback_labels as _feedback_labels
from gridsight.plans.common import daily_features, readings
from gridsight.plans.transformer_reports import zone_risk_summary
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import write_csv_file
from gridsight.sources.tables import read_table


def _banded_day(spark: SparkSession, data_dir: str, s: Settings, day=None) -> DataFrame:
    daily = daily_features(spark, data_dir, s, day=day or s.scoring_day)
    scored = daily.withColumn("score", F.col("peer_zscore"))
    return R.percentile_bands(scored, s.high_quantile, s.medium_quantile)


def anomaly_score_bands(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """High/Medium/Low band of every meter on the scoring day by day-wide percentiles."""
    return _banded_day(spark, data_dir, s).select(
        "meter_id", "dt_id", "zone", "score", "risk_level", "is_fraud_groundtruth")


def inspection_triage(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                      limit: int | None = None) -> DataFrame:
    """Loss-ranked High and Medium meters of the scoring day with reasons."""
    return R.triage(_banded_day(spark, data_dir, s), s.unit_lie_threshold,
                    s.night_ratio_threshold, s.rupees_per_kwh,
                    s.triage_limit if limit is None else limit)


def exempt_whitelisted(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The inspection list without meters on the exemption whitelist."""
    candidates = R.flagged(_banded_day(spark, data_dir, s))
    kept = R.apply_whitelist(candidates, read_table(spark, data_dir, "whitelist"))
    return R.triage(kept, s.unit_lie_threshold, s.night_ratio_threshold, s.rupees_per_kwh,
                    s.triage_limit)


def theft_hotspots(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Flagged meters and their loss by zone and transformer on the scoring day."""
    rows = R.with_loss(R.flagged(_banded_day(spark, data_dir, s)), s.rupees_per_kwh)
    return R.theft_hotspots(rows)


def kpi_summary(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Dashboard headline figures from the top-ranked triage list and the zone rollup."""
    return R.kpis(inspection_triage(spark, data_dir, s), zone_risk_summary(spark, data_dir, s))


def export_triage_csv(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                      out_path: str | None = None) -> DataFrame:
    """Write the inspection list as one headered CSV in rank order; return it read back."""
    path = out_path or f"{warehouse_dir(spark)}/triage_csv"
    renamed = inspection_triage(spark, data_dir, s).select(
        F.col("meter_id").alias("Meter_ID"), F.col("zone").alias("Zone"),
        F.col("risk_level").alias("Risk_Level"), F.col("est_loss_day").alias("Est_Loss_Day"),
        F.col("reason").alias("Reason"))
    write_csv_file(renamed, path, order_by=[F.desc("Est_Loss_Day"), F.asc("Meter_ID")])
    schema = "Meter_ID string, Zone string, Risk_Level string, Est_Loss_Day double, Reason string"
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path))


def label_breakdown(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """How the known theft meters fall into the bands on the scoring day."""
    known = _banded_day(spark, data_dir, s).filter(F.col("is_fraud_groundtruth") == 1)
    return known.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("risk_level") == "High").alias("high"),
                     F.count_if(F.col("risk_level") == "Medium").alias("medium"),
                     F.count_if(F.col("risk_level") == "Low").alias("low"))


def top_share_evaluation(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Precision, recall and F1 when the top share of the day's scores is called theft."""
    daily = daily_features(spark, data_dir, s, day=s.scoring_day).withColumn(
        "score", F.col("peer_zscore"))
    q = s.top_share_quantile
    name = f"p{int(round(q * 100))}"
    cut = R.score_cutoffs(daily, (q,)).select("date", F.col(name).alias("cutoff"))
    rows = daily.join(cut, "date", "left")
    report = E.classification_report(rows, F.col("is_fraud_groundtruth") == 1,
                                      F.col("score") >= F.col("cutoff"))
    # Both sides are single-row; the constant key pairs the cut-off with the report.
    cutoff = cut.agg(F.max("cutoff").alias("cutoff"))
    return (cutoff.withColumn("_k", F.lit(0)).join(report.withColumn("_k", F.lit(0)), "_k")
            .select("cutoff", "tp", "fp", "fn", "precision", "recall", "f1"))


def approx_score_cutoffs(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Approximate 95th and 99th score percentiles of every day, in bounded memory."""
    daily = daily_features(spark, data_dir, s).withColumn("score", F.col("peer_zscore"))
    return R.score_cutoffs(daily, (s.medium_quantile, s.high_quantile), exact=False).select(
        "date", "scores", F.col("p95"), F.col("p99"))


def feedback_labels(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Label per meter: the latest field verdict, else the id-prefix label."""
    meters = readings(spark, data_dir).select("meter_id").distinct()
    return _feedback_labels(meters, read_table(spark, data_dir, "feedback"), s.theft_prefix)


def choose_score_cutoff(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The score cut-off with the best F1 against verdict-corrected labels."""
    daily = daily_features(spark, data_dir, s, day=s.scoring_day).withColumn(
        "score", F.col("peer_zscore"))
    labels = _feedback_labels(daily.select("meter_id").distinct(),
                              read_table(spark, data_dir, "feedback"), s.theft_prefix)
    rows = daily.join(labels.select("meter_id", "label"), "meter_id", "left")
    return E.best_cutoff(rows, "score", "label").select("cutoff", "tp", "fp", "fn", "f1")
