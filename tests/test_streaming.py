"""Streaming windows and the incremental upsert on small made-up delivery files."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridsight.schemas import READINGS

T0 = datetime(2026, 3, 1)


def reading(meter, ts, kw, received, voltage=230.0, tamper=None, dt_id="D1", source="F/1.csv"):
    return (meter, dt_id, "F1", "Z1", ts, kw, voltage, tamper, 5.0, "LT2-domestic", 100.0, 30.0,
            0, 12.9, 77.5, received, source)


def drop(spark, folder, name, rows, stamp):
    """Deliver one file into `folder` and give it an arrival time."""
    staging = os.path.join(folder + "_staging", name)
    spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.rename(os.path.join(staging, part), target)
    os.utime(target, (stamp, stamp))


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bounded_lag_history_gives_the_same_features_as_the_full_history(spark):
    from datetime import date
    from gridsight.operators.load import hourly_features_from_load
    from gridsight.streaming.incremental import _lag_history
    rows = []
    for d in range(30):
        for hr in range(24):
            t = T0 + timedelta(days=d, hours=hr)
            rows.append(("D1", "Z1", t, 1.0 + d + hr / 100, 25.0, t.date()))
            if d < 3 or d >= 24:                      # D2 has a 21-day gap
                rows.append(("D2", "Z1", t, 2.0 + d + hr / 100, 25.0, t.date()))
    load = spark.createDataFrame(
        rows, "dt_id string, zone string, timestamp_hour timestamp_ntz, mw double, temp double, "
              "date date")
    touched = [date(2026, 3, 27)]
    part = _lag_history(load, touched, 168, 7, 14)
    counts = {r.dt_id: r["count"] for r in part.groupBy("dt_id").count().collect()}
    assert counts == {"D1": (30 - 12) * 24, "D2": 9 * 24}    # D1 from day 13, D2 whole
    dts = spark.createDataFrame([("D1", "Z1", 12.9, 77.5, "F1", 500.0),
                                 ("D2", "Z1", 12.9, 77.5, "F1", 500.0)],
                                "dt_id string, zone string, lat double, long double, "
                                "feeder_id string, capacity_kW double")
    on_or_after = F.col("timestamp_hour") >= F.lit(datetime(2026, 3, 27))
    got = hourly_features_from_load(part.drop("date"), dts).filter(on_or_after)
    want = hourly_features_from_load(load.drop("date"), dts).filter(on_or_after)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
