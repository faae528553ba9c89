"""The per-transformer learners: accuracy on known shapes, order independence, round trips."""

import os
import tempfile
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsight.operators import anomaly as A
from gridsight.operators import forecast as FC
from gridsight.plans.model_jobs import load_models, save_models


def test_boosting_learns_a_step_and_stages_add_up():
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 1, size=(400, 3))
    y = np.where(x[:, 0] > 0.5, 10.0, 0.0)
    base, trees = FC.boost(x, y, trees=100, depth=3, rate=0.05, min_leaf=20, max_leaves=8)
    assert base == pytest.approx(y.mean())
    stages = FC.staged_predictions(x, base, trees)
    assert stages.shape == (400, 100)
    # Splits are on 64 histogram bins, so points beside the step can land on the wrong side;
    # the mean alone would be 5.0 off.
    assert np.abs(stages[:, -1] - y).mean() < 0.25
    # Each stage adds one shrunken tree to the previous one.
    first = base + FC.tree_output(x, *trees[0])
    assert np.allclose(stages[:, 0], first)
    assert np.abs(stages[:, 10] - y).mean() > np.abs(stages[:, -1] - y).mean()


def test_too_few_rows_give_a_mean_only_model():
    x = np.arange(10, dtype=float).reshape(-1, 1)
    base, trees = FC.boost(x, x[:, 0] * 2, trees=10, depth=3, rate=0.1, min_leaf=20,
                           max_leaves=8)
    assert trees == [] and base == pytest.approx(9.0)


def hourly_rows(spark, dts=("D1", "D2"), hours=300):
    rows = []
    t0 = datetime(2026, 3, 1)
    for d, dt_id in enumerate(dts):
        for i in range(hours):
            t = t0 + timedelta(hours=i)
            mw = 1.0 + d + 0.5 * np.sin(2 * np.pi * t.hour / 24) + 0.01 * (i % 7)
            feats = [mw * 0.98, mw * 0.97, mw * 0.96, mw, 0.1, t.hour, t.isoweekday(),
                     int(t.isoweekday() >= 6), 0, 28.0, 784.0]
            rows.append((dt_id, "Z", t, float(mw), *[float(v) for v in feats], 2.0))
    cols = ["dt_id", "zone", "timestamp_hour", "mw", *FC.FEATURES, "capacity_mw"]
    return spark.createDataFrame(rows, cols)


def model_rows(models):
    return sorted((r.dt_id, r.n_train, r.base, str(r.feature), str(r.threshold), str(r.value))
                  for r in models.collect())


def test_forecasters_do_not_depend_on_partitioning(spark):
    rows = hourly_rows(spark)
    a = FC.fit_forecasters(rows, trees=100, depth=4)
    b = FC.fit_forecasters(rows.repartition(5).orderBy(F.rand(3)), trees=100, depth=4)
    assert model_rows(a) == model_rows(b)
    preds = FC.predict(rows, a).collect()
    err = np.mean([abs(p.mw - p.mw_pred) for p in preds])
    assert err < 0.1
    assert all(0.0 <= p.overload_prob <= 100.0 for p in preds)


def test_model_table_round_trip(spark):
    rows = hourly_rows(spark)
    fitted = FC.fit_forecasters(rows, trees=10, depth=3)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "models")
    loaded = load_models(spark, save_models(fitted, path))
    assert model_rows(loaded) == model_rows(fitted)
    p1 = {(r.dt_id, r.timestamp_hour): r.mw_pred for r in FC.predict(rows, fitted).collect()}
    p2 = {(r.dt_id, r.timestamp_hour): r.mw_pred for r in FC.predict(rows, loaded).collect()}
    assert p1 == p2


def test_average_path_constants():
    c = A.average_path(np.array([1, 2, 256]))
    assert c[0] == 0.0 and c[1] == pytest.approx(1.0)
    # Harmonic number estimated as ln(i) + Euler's constant, as in the isolation forest paper.
    h = np.log(255) + np.euler_gamma
    assert c[2] == pytest.approx(2 * h - 2 * 255 / 256)
    assert abs(c[2] - (2 * sum(1.0 / i for i in range(1, 256)) - 2 * 255 / 256)) < 0.01


def meter_days(spark, n=300):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        f = rng.normal(1.0, 0.05, size=len(A.FEATURES))
        rows.append((f"M{i:07d}", "D1", date(2026, 3, 1 + i % 28), *map(float, f)))
    # One meter-day far from the rest on every feature.
    rows.append(("H8000001", "D1", date(2026, 3, 30), *[9.0] * len(A.FEATURES)))
    return spark.createDataFrame(rows, ["meter_id", "dt_id", "date", *A.FEATURES])


def test_isolation_forest_ranks_the_outlier_first_whatever_the_layout(spark):
    feats = meter_days(spark)
    models = A.fit_detectors(feats, trees=50, subsample=64, seed=42)
    again = A.fit_detectors(feats.repartition(6).orderBy(F.rand(5)), trees=50, subsample=64,
                            seed=42)
    assert str(models.collect()[0].feature) == str(again.collect()[0].feature)
    scores = A.score_meters(feats, models).orderBy(F.desc("score"), "meter_id").collect()
    assert scores[0].meter_id == "H8000001"
    assert all(0.0 < s.score <= 1.0 for s in scores)
    assert scores[0].score > 0.6 > scores[len(scores) // 2].score


def test_scoring_splits_a_large_transformer_without_changing_scores(spark):
    feats = meter_days(spark)
    models = A.fit_detectors(feats, trees=20, subsample=64, seed=1)
    whole = {(r.meter_id, r.date): r.score for r in A.score_meters(feats, models).collect()}
    split = {(r.meter_id, r.date): r.score
             for r in A.score_meters(feats, models, rows_per_group=50).collect()}
    assert whole.keys() == split.keys()
    assert all(whole[k] == pytest.approx(split[k]) for k in whole)


def test_forest_growth_respects_sizes_depths_and_constant_features():
    rng = np.random.default_rng(3)
    samples = [rng.normal(size=(n, 4)) for n in (1, 2, 17, 256)]
    for x in samples:
        x[:, 2] = 5.0                      # constant: never a split feature
    depths = [int(np.ceil(np.log2(max(len(x), 2)))) for x in samples]
    trees = A.grow_forest(samples, rng, depths)
    assert len(trees) == len(samples)
    for (feat, thr, left, right, size), x, limit in zip(trees, samples, depths):
        assert size[0] == len(x)
        depth = {0: 0}
        for i, f in enumerate(feat):
            if f < 0:
                assert left[i] == right[i] == -1
                continue
            assert f != 2 and size[left[i]] + size[right[i]] == size[i]
            lo, hi = x[:, f].min(), x[:, f].max()
            assert lo <= thr[i] <= hi
            depth[left[i]] = depth[right[i]] = depth[i] + 1
        assert max(depth.values()) <= limit
        # Every row ends in exactly one leaf.
        assert sum(s for f, s in zip(feat, size) if f < 0) == len(x)
