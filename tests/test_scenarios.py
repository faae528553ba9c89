"""Planted fault patterns on small hand-made readings, checked against plain Python."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridsight.operators import scenarios as SC
from gridsight.schemas import READINGS

COLS = [f.name for f in READINGS.fields]


def reading(meter, dt_id, ts, kw, voltage=230.0, tamper=None, sanctioned=5.0, billed=100.0):
    return (meter, dt_id, "F1", "Z1", ts, kw, voltage, tamper, sanctioned, "LT2-domestic",
            billed, 30.0, 0, 12.9, 77.5, ts, "F1/20260302.csv")


def cohorts(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, theft boolean, gap boolean, "
                                       "festival boolean")


def test_cohorts_are_disjoint_sized_and_repeatable(spark):
    n = 20000
    meters = spark.range(n).select(F.format_string("M%07d", "id").alias("meter_id"))
    got = SC.assign_cohorts(meters, 0.03, 0.01, 0.30, seed=42)
    again = SC.assign_cohorts(meters.repartition(7), 0.03, 0.01, 0.30, seed=42)
    row = got.agg(F.count(F.lit(1)).alias("n"), F.count_if("theft").alias("t"),
                  F.count_if("gap").alias("g"), F.count_if("festival").alias("f"),
                  F.count_if(F.col("theft") & F.col("gap")).alias("both")).first()
    assert row.n == n and row.both == 0
    for count, p in ((row.t, 0.03), (row.g, 0.01), (row.f, 0.30)):
        assert abs(count - p * n) <= 4 * math.sqrt(p * (1 - p) * n) + 1
    assert sorted(got.collect()) == sorted(again.collect())
    other_seed = SC.assign_cohorts(meters, 0.03, 0.01, 0.30, seed=7)
    assert sorted(got.collect()) != sorted(other_seed.collect())


def test_theft_overload_festival_clip_and_billing(spark):
    rows = [
        reading("T1", "D1", datetime(2026, 3, 2, 2, 0), 0.5),     # night: +1.5..3 kW, tamper
        reading("T1", "D1", datetime(2026, 3, 2, 12, 0), 2.0),    # day: x0.3
        reading("T1", "D1", datetime(2026, 3, 2, 5, 30), 1.0),    # neither night nor day
        reading("O1", "D9", datetime(2026, 3, 2, 19, 0), 1.0),    # overload: +3 kW
        reading("O1", "D9", datetime(2026, 3, 2, 22, 0), 1.0),    # 22:00 is outside [18, 22)
        reading("F1", "D1", datetime(2026, 3, 10, 9, 0), 4.0, sanctioned=2.0),  # x2 then clip 6
        reading("F1", "D1", datetime(2026, 3, 11, 9, 0), -1.0, sanctioned=2.0),  # clip to 0
        reading("N1", "D1", datetime(2026, 3, 2, 9, 0), None),    # NULL stays NULL
    ]
    df = spark.createDataFrame(rows, READINGS)
    coh = cohorts(spark, [("T1", True, False, False), ("O1", False, False, False),
                          ("F1", False, False, True), ("N1", False, False, False)])
    dts = spark.createDataFrame([("D9",)], "dt_id string")
    out = SC.inject_faults(df, coh, dts, holidays=(date(2026, 3, 10),), seed=42)
    assert out.columns == COLS
    got = {(r.meter_id, r.timestamp): r for r in out.collect()}

    night = got[("T1", datetime(2026, 3, 2, 2, 0))]
    assert 2.0 <= night.kW <= 3.5
    assert night.tamper_type == "neutral_disconnect" and 180.0 <= night.voltage <= 200.0
    assert got[("T1", datetime(2026, 3, 2, 12, 0))].kW == pytest.approx(0.6)
    assert got[("T1", datetime(2026, 3, 2, 5, 30))].kW == pytest.approx(1.0)
    t1_real = sum(r.kW for k, r in got.items() if k[0] == "T1") * 0.25
    assert night.billed_monthly_units == pytest.approx(round(t1_real / 1.8, 1))

    assert got[("O1", datetime(2026, 3, 2, 19, 0))].kW == pytest.approx(4.0)
    assert got[("O1", datetime(2026, 3, 2, 22, 0))].kW == pytest.approx(1.0)
    o1_real = 5.0 * 0.25
    assert 0.9 * o1_real - 0.05 <= got[("O1", datetime(2026, 3, 2, 19, 0))] \
        .billed_monthly_units <= 1.1 * o1_real + 0.05

    assert got[("F1", datetime(2026, 3, 10, 9, 0))].kW == pytest.approx(6.0)
    assert got[("F1", datetime(2026, 3, 11, 9, 0))].kW == pytest.approx(0.0)
    assert got[("N1", datetime(2026, 3, 2, 9, 0))].kW is None


def test_gaps_blank_about_the_share_after_billing(spark):
    slots = [reading("G1", "D1", datetime(2026, 3, 1) + timedelta(minutes=15 * i), 1.0)
             for i in range(96)]
    df = spark.createDataFrame(slots, READINGS)
    coh = cohorts(spark, [("G1", False, True, False)])
    none = spark.createDataFrame([], "dt_id string")
    out = SC.inject_faults(df, coh, none, gap_share=0.2, seed=42).collect()
    blank = [r for r in out if r.kW is None]
    assert all(r.voltage is None for r in blank)
    assert 5 <= len(blank) <= 35
    # Billing used the load before the gaps were cut.
    assert {r.billed_monthly_units for r in out} != {None}
    real = 96 * 1.0 * 0.25
    assert 0.9 * real - 0.05 <= out[0].billed_monthly_units <= 1.1 * real + 0.05
