"""Evaluation: forecast errors, classification reports and the project's quality gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.operators.groups import in_ranges


def _zero_div(num, den) -> F.Column:
    return F.coalesce(F.try_divide(num, F.nullif(den, F.lit(0))), F.lit(0.0)).cast("double")


def error_columns(actual: str = "mw", pred: str = "mw_lag24") -> list:
    """Absolute error, and percentage error where the actual is not zero."""
    err = F.abs(F.col(actual) - F.col(pred))
    ape = F.when(F.col(actual) != 0, err / F.col(actual) * 100)
    return [err.alias("_ae"), ape.alias("_ape")]


def naive_backtest(hourly: DataFrame, start, end, pred: str = "mw_lag24") -> DataFrame:
    """Per transformer: rows, MAE and MAPE of a forecast column over [start, end].

    A last row `ALL` sums the rows and takes unweighted means of the per-DT
    errors (NULLs skipped).
    """
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    rows = hourly.filter((F.col("timestamp_hour") >= lo) & (F.col("timestamp_hour") <= hi)
                         & F.col("mw").isNotNull() & F.col(pred).isNotNull())
    per_dt = (rows.select("dt_id", *error_columns("mw", pred))
              .groupBy("dt_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("_ae").alias("mae"),
                   F.avg("_ape").alias("mape")))
    overall = per_dt.agg(F.lit("ALL").alias("dt_id"), F.sum("rows").cast("long").alias("rows"),
                         F.avg("mae").alias("mae"), F.avg("mape").alias("mape"))
    # An empty table still gets its ALL row, with 0 rows.
    overall = overall.select("dt_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                             "mae", "mape")
    return per_dt.unionByName(overall)


def pooled_errors(hourly: DataFrame, start, pred: str = "mw_lag24") -> DataFrame:
    """Pooled MAE and MAPE (%) of a forecast column from `start` on (one row)."""
    lo = F.lit(start).cast("timestamp_ntz")
    rows = hourly.filter((F.col("timestamp_hour") >= lo) & F.col("mw").isNotNull()
                         & F.col(pred).isNotNull())
    return rows.select(*error_columns("mw", pred)).agg(
        F.avg("_ae").alias("mae"), F.avg("_ape").alias("mape"))


def classification_report(df: DataFrame, actual, predicted) -> DataFrame:
    """tp, fp, fn; precision and recall in percent; F1 on 0..1 (empty divisor gives 0)."""
    a = F.coalesce(actual if isinstance(actual, F.Column) else F.col(actual), F.lit(False))
    p = F.coalesce(predicted if isinstance(predicted, F.Column) else F.col(predicted),
                   F.lit(False))
    counts = df.agg(F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
                    F.count_if(a & ~p).alias("fn"))
    return with_scores(counts)


def with_scores(counts: DataFrame) -> DataFrame:
    """precision and recall in percent and F1 on 0..1 from tp, fp and fn columns."""
    prec = _zero_div(F.col("tp"), F.col("tp") + F.col("fp")) * 100
    rec = _zero_div(F.col("tp"), F.col("tp") + F.col("fn")) * 100
    return (counts.withColumn("precision", prec).withColumn("recall", rec)
            .withColumn("f1", _zero_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")) / 100))


def metric_rows(wide: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row table of metrics into one row per metric (metric, value)."""
    casted = wide.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    return casted.unpivot([], metrics, "metric", "value")


def feature_baseline_report(hourly: DataFrame, daily: DataFrame, test_start,
                            lie: float = 1.5, mae_target: float = 1.0,
                            precision_target: float = 60.0) -> DataFrame:
    """Naive forecast error and billing-rule quality, with pass or fail."""
    naive = pooled_errors(hourly, test_start).select(
        F.col("mae").alias("naive_mae"), F.col("mape").alias("naive_mape"))
    rule = classification_report(daily, F.col("is_fraud_groundtruth") == 1,
                                 F.col("unit_lie_ratio") > lie).select(
        F.col("tp").alias("rule_tp"), F.col("fp").alias("rule_fp"),
        F.col("fn").alias("rule_fn"), F.col("precision").alias("rule_precision"),
        F.col("recall").alias("rule_recall"), F.col("f1").alias("rule_f1"))
    names = ["naive_mae", "naive_mape", "rule_tp", "rule_fp", "rule_fn", "rule_precision",
             "rule_recall", "rule_f1"]
    # Both sides are single-row aggregates; the constant key pairs them.
    wide = naive.withColumn("_k", F.lit(0)).join(rule.withColumn("_k", F.lit(0)), "_k")
    long = metric_rows(wide, names)
    passed = (F.when(F.col("metric") == "naive_mae", F.col("value") < mae_target)
              .when(F.col("metric") == "rule_precision", F.col("value") > precision_target))
    return long.withColumn("passed", passed)


def cumulative_from_top(values: DataFrame, score: str, sums: list[str], by=("date",)) -> DataFrame:
    """For every distinct score, the sums of `sums` over rows with a score at or above it.

    An exact running total in descending score order that never puts a whole
    group in one task: each range of scores (see `in_ranges`) adds its own running total
    to the sums of its group's ranges above it.  Returns one row per (by..., score)
    with the accumulated columns.
    """
    by = list(by)
    order = [*map(F.asc, by), F.desc(score)]
    per_score = in_ranges(values.groupBy(*by, score).agg(*[F.sum(c).alias(c) for c in sums]), *order)
    above = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_score.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
               .select(*by, "_range", *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}") for c in sums]))
    inner = Window.partitionBy(*by, "_range").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_score.join(offsets, by + ["_range"])
            .select(*by, score, *[(F.sum(c).over(inner) + F.col(f"_o_{c}")).alias(c) for c in sums]))


def best_cutoff(scored: DataFrame, score: str = "score", label: str = "label",
                by=("date",)) -> DataFrame:
    """The cut-off with the best F1 when `score >= cutoff` is called positive.

    Candidates are every distinct score; ties in F1 go to the largest cut-off.
    One row per group with at least one scored row.
    """
    rows = (scored.filter(F.col(score).isNotNull())
            .select(*by, score, (F.col(label) == 1).cast("long").alias("_pos"),
                    (F.col(label) != 1).cast("long").alias("_neg")))
    totals = rows.groupBy(*by).agg(F.sum("_pos").alias("_P"))
    cum = cumulative_from_top(rows, score, ["_pos", "_neg"], by=by)
    cand = (cum.join(totals, list(by), "left")
            .select(*by, F.col(score).alias("cutoff"), F.col("_pos").alias("tp"),
                    F.col("_neg").alias("fp"), (F.col("_P") - F.col("_pos")).alias("fn")))
    cand = cand.withColumn(
        "f1", _zero_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    best = cand.groupBy(*by).agg(F.max(F.struct("f1", "cutoff", "tp", "fp", "fn")).alias("_b"))
    return best.select(*by, F.col("_b.cutoff").alias("cutoff"),
                       F.col("_b.tp").cast("long").alias("tp"),
                       F.col("_b.fp").cast("long").alias("fp"),
                       F.col("_b.fn").cast("long").alias("fn"), F.col("_b.f1").alias("f1"))
