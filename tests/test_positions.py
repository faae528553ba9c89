"""Positions and running totals over ranges equal those of a plain sort, however the rows are cut."""

import random

import pytest
from pyspark.sql import functions as F

from gridsight.operators.evaluate import cumulative_from_top
from gridsight.operators.operations import global_position


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    return [(k, draw.choice([None, 1.5, 2.5, draw.random()]), draw.choice(["a", "b"]), draw.randint(0, 3)) for k in range(3000)]


def test_positions(spark, rows):
    df = spark.createDataFrame(rows, "id long, loss double, day string, n long").repartition(7)
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    for merged in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        got = global_position(df, "loss", F.asc("id")).orderBy("position").collect()
        assert [r["position"] for r in got] == list(range(1, 3001)) and [r["id"] for r in got] == [r[0] for r in want]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert global_position(df.limit(0), "loss", F.asc("id")).count() == 0


def test_running_totals(spark, rows):
    known = [r for r in rows if r[1] is not None]
    df = spark.createDataFrame(known, "id long, loss double, day string, n long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = {(r["day"], r["loss"]): r["n"] for r in cumulative_from_top(df, "loss", ["n"], by=("day",)).collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {(d, x): sum(r[3] for r in known if r[2] == d and r[1] >= x) for d, x in {(r[2], r[1]) for r in known}}
