"""The daily and hourly feature tables on small rows worked out by hand."""

from datetime import date, datetime, timedelta

import pytest

from gridsight.operators.load import hourly_features_from_load
from gridsight.operators.meters import meter_daily
from gridsight.plans import feed_jobs, meter_reports
from gridsight.schemas import READINGS

DAY = datetime(2026, 3, 5)


def row(meter="M1", dt="D1", slot=0, kw=1.0, day=DAY, received=None, billed=300.0, tamper=None, volts=230.0):
    return (meter, dt, "F1", "Z1", day + timedelta(minutes=15 * slot), kw, volts, tamper, 5.0,
            "LT2-domestic", billed, 30.0, 0, 12.9, 77.5, received or day + timedelta(days=1), "F1/1.csv")


def test_a_day_of_one_meter(spark):
    rows = [row(slot=s, kw=2.0 if s < 8 else 1.0) for s in range(40)] + [row(slot=40, kw=None)]
    rows[10] = row(slot=10, kw=1.5, tamper="neutral_disconnect", volts=170.0)
    got = meter_daily(spark.createDataFrame(rows, READINGS)).collect()
    assert len(got) == 1
    r = got[0]
    # 8 x 2 + 31 x 1 + 1.5 kW in quarter hours; hours 0-5 are the first 24 slots.
    assert r["real_units_day"] == pytest.approx(48.5 / 4)
    assert r["billed_units_day"] == pytest.approx(10.0)
    assert r["unit_lie_ratio"] == pytest.approx(48.5 / 40)
    assert r["night_ratio"] == pytest.approx(32.5 / 48.5)
    assert (r["max_kw"], r["load_factor"]) == (2.0, 0.4)
    assert (r["tamper_spikes"], r["voltage_drops"], r["zero_hours"]) == (1, 1, 0)
    assert r["peer_zscore"] is None and r["is_fraud_groundtruth"] == 0


def test_a_low_run_counts_for_every_transformer_of_the_meter_that_day(spark):
    rows = [row(dt="D1", slot=s, kw=0.0) for s in range(20)] + [row(dt="D2", slot=s, kw=0.0) for s in range(20, 40)]
    rows += [row("M2", slot=s, kw=0.0) for s in range(16)]
    got = {(r["meter_id"], r["dt_id"]): r["zero_hours"] for r in meter_daily(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {("M1", "D1"): 1, ("M1", "D2"): 1, ("M2", "D1"): 0}


def test_hourly_lags_count_rows_and_statistics_take_the_same_hour(spark):
    start = datetime(2026, 3, 1)
    load = spark.createDataFrame([("D1", "Z1", start + timedelta(hours=h), float(h), 30.0) for h in range(72)],
                                 "dt_id string, zone string, timestamp_hour timestamp_ntz, mw double, temp double")
    master = spark.createDataFrame([("D1", "Z1", 1.0, 2.0, "F1", 50.0), ("D1", "Z1", 1.0, 2.0, "F1", 80.0)],
                                   "dt_id string, zone string, lat double, long double, feeder_id string, capacity_kW double")
    got = {r["timestamp_hour"]: r for r in hourly_features_from_load(load, master, [], (1, 24), 7).collect()}
    last = got[start + timedelta(hours=71)]
    assert (last["mw_lag1"], last["mw_lag24"], last["capacity"]) == (70.0, 47.0, 80.0)
    assert last["rolling_mean_7d"] == pytest.approx((47 + 23) / 2)


def write(spark, folder, rows):
    spark.createDataFrame(rows, READINGS).write.parquet(f"{folder}/readings.parquet")
    return str(folder)


def test_builds_return_their_own_dates_and_keep_the_others(spark, tmp_path):
    early = write(spark, tmp_path / "a", [row(slot=s) for s in range(4)])
    late = write(spark, tmp_path / "b", [row(slot=s, day=DAY + timedelta(days=5)) for s in range(4)])
    out = str(tmp_path / "out")
    assert [r["date"] for r in meter_reports.build_meter_daily(spark, early, out_path=out).collect()] == [date(2026, 3, 5)]
    assert [r["date"] for r in meter_reports.build_meter_daily(spark, late, out_path=out).collect()] == [date(2026, 3, 10)]
    assert spark.read.parquet(out).count() == 2


def test_one_late_row_leaves_the_rest_of_the_day(spark, tmp_path):
    first = write(spark, tmp_path / "a", [row(slot=s) for s in range(50)])
    late = write(spark, tmp_path / "b", [row(slot=60, received=DAY + timedelta(days=3))])
    out = str(tmp_path / "out")
    assert feed_jobs.ingest_readings(spark, first, out_dir=out).count() == 50
    assert feed_jobs.ingest_readings(spark, late, out_dir=out).count() == 51
