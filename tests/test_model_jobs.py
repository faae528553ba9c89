"""Model jobs without reference SQL, checked against brute-force recomputation from their rows."""

import os

import pytest

from gridsight.plans import model_jobs, scenario_jobs


@pytest.fixture(scope="module")
def tiny(data_root_dir):
    return os.path.join(data_root_dir, "sf0.001")


def counts(rows, flag):
    tp = sum(1 for r in rows if r.is_fraud_groundtruth == 1 and r[flag])
    fp = sum(1 for r in rows if r.is_fraud_groundtruth != 1 and r[flag])
    fn = sum(1 for r in rows if r.is_fraud_groundtruth == 1 and not r[flag])
    return tp, fp, fn


def test_hybrid_flag_quality_counts_every_meter_day(spark, tiny):
    flags = model_jobs.hybrid_theft_flags(spark, tiny).collect()
    assert all(r.hybrid_flag == (r.detector_flag or r.rule_flag) for r in flags)
    got = {r.flag: r for r in model_jobs.hybrid_comparison(
        spark.createDataFrame(flags)).collect()}
    for flag in ("detector_flag", "rule_flag", "hybrid_flag"):
        tp, fp, fn = counts(flags, flag)
        assert (got[flag].tp, got[flag].fp, got[flag].fn) == (tp, fp, fn)
        precision = 100.0 * tp / (tp + fp) if tp + fp else 0.0
        assert got[flag].precision == pytest.approx(precision)


def test_planted_fault_recall_accounts_for_every_planted_unit(spark, tiny):
    cohorts = scenario_jobs.assign_scenario_cohorts(spark, tiny).collect()
    report = {(r.fault, r.check): r for r in scenario_jobs.planted_fault_recall(spark, tiny)
              .collect()}
    assert set(report) == {("theft", "detector"), ("theft", "billing_rule"), ("theft", "hybrid"),
                           ("overload", "forecast_red"), ("overload", "breach"),
                           ("gap", "missing_share")}
    for r in report.values():
        assert 0 <= r.caught <= r.planted <= r.units
        assert r.recall is None or 0.0 <= r.recall <= 1.0
    theft = report[("theft", "hybrid")]
    assert theft.caught >= max(report[("theft", "detector")].caught,
                               report[("theft", "billing_rule")].caught)
    # Cohorts cover registered meters; only those with readings can be planted.
    assert report[("gap", "missing_share")].planted <= sum(1 for c in cohorts if c.gap)
    assert report[("theft", "hybrid")].planted <= sum(1 for c in cohorts if c.theft)


@pytest.mark.parametrize("job", [model_jobs.model_quality_gates, model_jobs.nightly_scoring_from_saved_models])
def test_a_job_computes_each_feature_table_once(spark, tiny, tmp_path, monkeypatch, job):
    made = []
    for name in ("daily_features", "hourly_features"):
        build = getattr(model_jobs, name)
        monkeypatch.setattr(model_jobs, name, lambda *a, _n=name, _f=build, **k: made.append(_n) or _f(*a, **k))
    spark.conf.set("gridsight.warehouse.dir", str(tmp_path))
    try:
        job(spark, tiny)
    finally:
        spark.conf.unset("gridsight.warehouse.dir")
    assert sorted(made) == ["daily_features", "hourly_features"]
