"""Energy balance, dead spells, crew history and hit rates against plain recomputation on made-up rows."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from gridsight import schemas
from gridsight.operators import balance, operations, outages

START = datetime(2026, 3, 1)
SLOT = timedelta(minutes=15)


@pytest.fixture(scope="module")
def readings():
    """Eight meters over two days: outages, missing slots and kW, and one that changes transformer."""
    draw = random.Random(5)
    rows = []
    for m in range(8):
        dark = [draw.randrange(0, 170) for _ in range(2)] + [40]
        for k in range(192):
            if draw.random() < 0.05:
                continue
            kw = 0.01 if any(d <= k < d + 30 for d in dark) and m != 3 else draw.choice([0.5, 1.0, 0.02])
            dt = "D2" if m > 4 or (m == 1 and k > 60) else "D1"
            rows.append((f"M{m}", dt, START + k * SLOT, None if draw.random() < 0.01 else kw))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, dt_id string, timestamp timestamp_ntz, kW double")


def test_dead_spells_and_their_neighbours(spark, readings):
    expected = set()
    for meter in {r[0] for r in readings}:
        run = []
        for r in [r for r in readings if r[0] == meter] + [(meter, "", None, None)]:
            if r[3] is not None and r[3] < 0.05:
                run.append(r)
                continue
            if len(run) > 16:
                dt, first, last = run[0][1], run[0][2], run[-1][2]
                near = defaultdict(list)
                for n in readings:
                    if n[0] != meter and n[1] == dt and first <= n[2] <= last and n[3] is not None:
                        near[n[0]].append(n[3])
                dark = sum(max(v) < 0.05 for v in near.values())
                expected.add((meter, first, last, dt, len(run), len(near), dark, dark / len(near) if near else None))
            run = []
    current = frame(spark, readings)
    got = outages.with_dark_neighbours(outages.dead_spells(current), current)
    assert len(expected) > 5
    assert {tuple(r) for r in got.collect()} == expected


def test_feeder_balance_covers_only_hours_that_all_circuits_report(spark, readings):
    draw = random.Random(6)
    energy, kwh = [], {}
    for dt, circuits in (("D1", 2), ("D2", 1), ("D3", 1)):
        for h in range(48):
            for c in range(circuits):
                if draw.random() < 0.1:
                    continue
                for copy in range(draw.choice([1, 2])):
                    value = draw.choice([1.5, 2.5, None, float("nan")])
                    at = START + timedelta(hours=h)
                    energy.append((len(energy), dt, c, at, value, START + timedelta(days=3)))
                    kwh[dt, at, c] = value if value == value else None
    days = defaultdict(lambda: [0, 0.0, [], set(), 0])
    for dt, circuits in (("D1", 2), ("D2", 1), ("D3", 1)):
        for h in range(48):
            at = START + timedelta(hours=h)
            values = [kwh.get((dt, at, c)) for c in range(circuits)]
            if None in values:
                continue
            day = days[dt, at.date()]
            day[0] += 1
            day[1] += sum(values)
            for m, d, t, kw in readings:
                if d == dt and at <= t < at + timedelta(hours=1):
                    day[3].add(m)
                    if kw is None:
                        day[4] += 1
                    else:
                        day[2].append(kw)
    got = balance.feeder_balance(frame(spark, readings), spark.createDataFrame(energy, schemas.DT_ENERGY)).collect()
    assert {(r.dt_id, r.date) for r in got} == set(days)
    for r in got:
        hours, delivered, kws, meters, missing = days[r.dt_id, r.date]
        assert (r.hours, r.meters, r.missing_kw) == (hours, len(meters), missing)
        assert r.delivered_kwh == pytest.approx(delivered)
        if kws:
            assert r.metered_kwh == pytest.approx(sum(kws) / 4)
            assert r.loss_pct == pytest.approx((delivered - sum(kws) / 4) / delivered * 100)
        else:
            assert r.metered_kwh is None and r.loss_kwh is None and r.loss_pct is None


def test_roster_history_gives_the_roster_at_any_time(spark):
    hour = lambda h: START + timedelta(hours=h)
    roster = [("Z1", "Asha", "1"), ("Z1", "Asha", "1"), ("Z2", "Ravi", "2"), (" Z1", "Ivy", "3")]
    changes = [(1, hour(1), "upsert", "Z1", "Mina", "4", "u"), (2, hour(5), "remove", "Z2", None, None, "u"),
               (3, hour(5), "upsert", "Z1", "Mina", "4", "u"), (4, hour(3), "upsert", "Z3", "Omar", "5", "u"),
               (5, hour(3), "remove", "Z3", None, None, "u"), (6, hour(9), "other", "Z1", "Nobody", "6", "u")]
    r, c = spark.createDataFrame(roster, schemas.ROSTER), spark.createDataFrame(changes, schemas.ROSTER_CHANGES)
    history = operations.roster_history(r, c).collect()
    for t in (0, 1, 3, 4, 5, 10):
        now = sorted((h.zone, h.lineman_name) for h in history if (h.valid_from is None or h.valid_from <= hour(t))
                     and (h.valid_to is None or h.valid_to > hour(t)))
        past = operations.apply_roster_changes(r, c.filter(c.changed_at <= hour(t))).collect()
        assert now == sorted((p.zone, p.lineman_name) for p in past)


def test_hit_rate_takes_the_latest_verdict_after_each_request(spark):
    hour = lambda h: START + timedelta(hours=h)
    requests = [(1, hour(0), "A", "u"), (2, hour(4), "A", "u"), (3, hour(9), "A", "u"), (4, hour(2), "B", "u"),
                (5, hour(2), "X", "u")]
    feedback = [(1, hour(3), "A", False, "", "u"), (2, hour(8), "A", False, "", "u"), (3, hour(8), "A", True, "", "u"),
                (4, hour(2), "B", False, "", "u")]
    master = [("A", "D1", "F", "Z1", 1.0, "t", 0.0, 0.0), ("B", "D1", "F", "Z1", 1.0, "t", 0.0, 0.0)]
    got = operations.inspection_hit_rate(
        spark.createDataFrame(requests, schemas.DISPATCH_REQUESTS), spark.createDataFrame(master, schemas.METER_MASTER),
        spark.createDataFrame(feedback, schemas.FEEDBACK)).collect()
    rows = {r.zone: tuple(r)[1:] for r in got}
    assert rows["Z1"] == (4, 3, 2, pytest.approx(200 / 3), pytest.approx((3 + 4 + 0) / 3))
    assert rows["Unknown"] == (1, 0, 0, None, None)
