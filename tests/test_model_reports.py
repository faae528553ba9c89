"""The desk's reports on the fitted models, and the desk run, on the smallest tables."""

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridsight.config import Settings
from gridsight.plans import common, desk_jobs, model_jobs, model_reports
from gridsight.sources.tables import read_table

SMALL = Settings().but(forecast_trees=10, detector_trees=20)


@pytest.fixture(scope="module")
def tiny(data_root_dir):
    return os.path.join(data_root_dir, "sf0.001")


def test_risk_map_has_every_transformer_read_that_day(spark, tiny, tmp_path):
    rows = model_reports.model_risk_map(spark, tiny, SMALL, out_dir=str(tmp_path)).collect()
    day = common.readings(spark, tiny).filter(F.to_date("timestamp") == F.lit(SMALL.scoring_day))
    assert {(r.dt_id, r.zone) for r in rows} == {tuple(r) for r in day.select("dt_id", "zone").distinct().collect()}
    assert any(r.mw_pred is not None for r in rows)
    for r in rows:
        if r.mw_pred is not None and r.capacity_mw is not None:
            share = r.mw_pred / r.capacity_mw
            assert r.risk_level == ("Red" if share > 0.9 else "Amber" if share > 0.7 else "Green")
        bands = [x.risk_level for x in rows if x.zone == r.zone]
        assert r.zone_severity == next((b for b in ("Red", "Amber", "Green") if b in bands), None)


def test_a_silent_transformer_still_gets_a_forecast_hour(spark):
    hour = lambda h: datetime(2026, 3, 30, h)
    load = spark.createDataFrame([("A", "Z", hour(17), 1.0, 30.0), ("B", "Z", hour(18), 2.0, 31.0)],
                                 "dt_id string, zone string, timestamp_hour timestamp_ntz, mw double, temp double")
    at = {r.dt_id: r for r in model_reports.with_forecast_hour(load, hour(18)).collect() if r.timestamp_hour == hour(18)}
    assert (at["A"].mw, at["A"].temp, at["B"].mw, at["B"].temp) == (None, 30.0, 2.0, 31.0)


def test_inspection_list_is_ranked_and_leaves_exempt_meters_out(spark, tiny, tmp_path):
    rows = model_reports.model_inspection_list(spark, tiny, SMALL, out_dir=str(tmp_path)).orderBy("position").collect()
    exempt = {r.meter_id for r in read_table(spark, tiny, "whitelist").collect()}
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(rows, key=lambda r: (-r.est_loss_day, r.meter_id, r.dt_id))
    assert not exempt & {r.meter_id for r in rows} and {r.risk_level for r in rows} <= {"High", "Medium"}
    n = common.readings(spark, tiny).filter(F.to_date("timestamp") == F.lit(SMALL.scoring_day)).select(
        "meter_id", "dt_id").distinct().count()
    assert len(rows) <= n - math.ceil(0.95 * (n - 1)) + 1


def test_detector_drift_flags_the_trained_share(spark, tiny):
    rows = model_reports.detector_drift(spark, tiny, SMALL).collect()
    for dt in {r.dt_id for r in rows}:
        before = [r for r in rows if r.dt_id == dt and r.date < SMALL.test_start.date()]
        assert len({r.trained_cutoff for r in before}) <= 1
        assert sum(r.flagged or 0 for r in before) <= 0.03 * sum(r.meters for r in before) + 1


def test_desk_run_logs_every_action_once(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    first = desk_jobs.run_inspection_desk(spark, odd_dir, SMALL, out_dir=out).collect()
    old = read_table(spark, odd_dir, "audit_log").collect()
    actions = desk_jobs.derive_audit_events(spark, odd_dir, publish=False).count()
    files = common.readings(spark, odd_dir).select("source_file").distinct().count()
    assert len(first) == len(old) + actions + files + 1
    ids = [r.event_id for r in first]
    assert len(ids) == len(set(ids)) and set(old) <= set(first)
    assert sorted(ids)[len(old):] == sorted(set(ids) - {r.event_id for r in old})
    again = desk_jobs.run_inspection_desk(spark, odd_dir, SMALL, out_dir=out).collect()
    assert set(again) == set(first) and len(again) == len(first)
    assert desk_jobs.audit_trail(spark, odd_dir, desk_dir=f"{out}/desk").count() == len(first)


def test_scoring_one_day_gives_the_scores_of_the_full_history(spark, tiny):
    feats, extra = model_jobs.detector_inputs(spark, tiny, SMALL)
    forests = model_jobs.fit_forests(spark, feats, SMALL)
    day = {r.meter_id: r.score for r in model_jobs.day_scores(spark, feats, extra, SMALL, forests).collect()}
    every = model_jobs.A.score_meters(feats, forests).filter(F.col("date") == F.lit(SMALL.scoring_day))
    assert day and day == {r.meter_id: r.score for r in every.collect()}
