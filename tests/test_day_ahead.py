"""The day-ahead forecast and its warnings, against plain calculations."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridsight.operators import day_ahead as D
from gridsight.plans import day_ahead_jobs

DAY = date(2026, 3, 30)


@pytest.fixture(scope="module")
def load(spark, sf001):
    return day_ahead_jobs.load_history(spark, sf001)


def as_dict(df):
    return {(r["dt_id"], r["zone"], r["timestamp_hour"]): r for r in df.collect()}


def test_forecast_beats_repeating_the_day_before(load):
    loads = {k: r["mw"] for k, r in as_dict(load).items()}
    rows = as_dict(D.forecast_day(load, DAY, [date(2026, 3, 10), date(2026, 3, 21)]))
    pairs = {(a, b) for a, b, t in loads if t.date() < DAY}
    assert set(rows) == {(*p, datetime(2026, 3, 30, h)) for p in pairs for h in range(24)}
    both = [(r["mw_pred"], loads[k], loads[(*k[:2], k[2] - timedelta(days=1))]) for k, r in rows.items()
            if loads.get(k) is not None and loads.get((*k[:2], k[2] - timedelta(days=1))) is not None]
    assert len(both) > 200 and all(p >= 0 for p, _, _ in both)
    assert sum(abs(p - y) for p, y, _ in both) < 0.9 * sum(abs(n - y) for _, y, n in both)


def test_nothing_of_the_day_is_used(spark, load):
    changed = load.withColumn("mw", F.when(F.to_date("timestamp_hour") >= F.lit(DAY), F.col("mw") * 9).otherwise(F.col("mw")))
    without = load.filter(F.to_date("timestamp_hour") < F.lit(DAY)).repartition(5)
    want = as_dict(D.forecast_day(load, DAY))
    assert as_dict(D.forecast_day(changed, DAY)) == want == as_dict(D.forecast_day(without, DAY))


def test_pairs_with_little_history(spark):
    at = lambda d, h: datetime(2026, 3, d, h)
    load = spark.createDataFrame([("new", "Z", at(29, 5), 2.0), ("silent", "Z", at(1, 5), None), ("gone", None, at(30, 1), 1.0)],
                                 "dt_id string, zone string, timestamp_hour timestamp_ntz, mw double")
    got = as_dict(D.forecast_day(load, DAY))
    assert len(got) == 48 and {r["mw_pred"] for k, r in got.items() if k[0] == "new"} == {2.0}
    assert {r["mw_pred"] for k, r in got.items() if k[0] == "silent"} == {None}
    assert D.forecast_day(load.limit(0), DAY).count() == 0


def test_overloads_in_plain_words(spark):
    at = lambda d, h: datetime(2026, 3, d, h)
    forecast = spark.createDataFrame(
        [("A", "Z", at(30, 0), 3.0, 2.0), ("B", "Z", at(30, 0), 1.0, 1.0), ("C", "Z", at(30, 0), 9.0, None), ("A", "Z", at(30, 19), 2.5, 2.0),
         ("A", "Y", at(30, 12), 1.0, 2.0)],
        "dt_id string, zone string, timestamp_hour timestamp_ntz, mw_pred double, capacity_mw double")
    load = spark.createDataFrame(
        [("A", "Z", at(23, 0), 1.0), ("B", "Z", at(23, 0), 1.0), ("A", "Z", at(16, 0), 4.0), ("C", "Z", at(16, 0), 50.0), ("A", "Z", at(9, 0), None),
         ("A", "Z", at(22, 0), 70.0), ("A", "Z", at(30, 0), 70.0)],
        "dt_id string, zone string, timestamp_hour timestamp_ntz, mw double")
    got = {(r["zone"], r["hour"]): r for r in D.zone_overloads(forecast, load, DAY).collect()}
    midnight = got["Z", 0]
    assert (midnight["mw_pred"], midnight["capacity_mw"], midnight["usual_mw"]) == (4.0, 3.0, 3.0)
    assert midnight["message"] == "Zone Z: 4.000MW predicted 12AM vs 3.000MW capacity. Reason: 33% spike vs last 4 Mondays."
    assert got["Z", 19]["message"] == "Zone Z: 2.500MW predicted 7PM vs 2.000MW capacity." and got["Z", 19]["spike_pct"] is None
    assert got["Y", 12]["message"] is None and not got["Y", 12]["overloaded"]


def test_alert_review_counts_each_hour(spark, data_root_dir, tmp_path):
    folder = os.path.join(data_root_dir, "sf0.001")
    rows = day_ahead_jobs.overload_alert_review(spark, folder, out_dir=str(tmp_path)).collect()
    loads = {k: r["mw"] for k, r in as_dict(day_ahead_jobs.load_history(spark, folder)).items()}
    tables = day_ahead_jobs.PublishedTables(str(tmp_path))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for k, r in as_dict(day_ahead_jobs.stored_forecasts(spark, tables, [date(2026, 3, 24) + timedelta(days=n) for n in range(7)])).items():
        if None not in (loads.get(k), r["mw_pred"], r["capacity_mw"]):
            over, alert = loads[k] > 0.9 * r["capacity_mw"], r["risk_level"] == "Red"
            want[(*k[:2], k[2].date())] = [a + b for a, b in zip(want[(*k[:2], k[2].date())], (1, over, alert, over and alert))]
    assert {tuple(r)[:3]: list(r)[3:7] for r in rows} == dict(want)
