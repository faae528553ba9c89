"""Exact percentiles of large groups equal Spark's in-memory exact percentile."""

import pytest
from pyspark.sql import functions as F

from gridsight.operators.quantiles import exact_percentiles

QS = (0.0, 0.05, 0.5, 0.95, 0.97, 0.99, 1.0)


def expected(df):
    df = df.filter(~F.isnan("v"))   # NaN scores are left out, as NULL ones are
    return {r["g"]: r for r in df.groupBy("g").agg(
        F.count("v").alias("scores"),
        *[F.percentile("v", F.lit(q)).alias(f"q{i}") for i, q in enumerate(QS)]).collect()}


def check(df, **kw):
    names = [f"q{i}" for i in range(len(QS))]
    got = {r["g"]: r for r in exact_percentiles(df, "v", QS, by=("g",), names=names,
                                                **kw).collect()}
    want = expected(df)
    assert set(got) == set(want)
    for g, r in want.items():
        assert got[g]["scores"] == r["scores"]
        for n in names:
            assert got[g][n] == pytest.approx(r[n], rel=1e-12, abs=1e-12), (g, n)


def test_large_groups_with_ties_nulls_and_small_groups(spark):
    base = spark.range(60000).select(
        (F.col("id") % 3).alias("g"),
        F.when(F.col("id") % 7 == 0, F.lit(0.5))              # a block of tied values
         .when(F.col("id") % 101 == 0, F.lit(None))
         .otherwise(F.rand(11)).alias("v"))
    tiny = spark.createDataFrame([(10, 0.3), (11, 0.1), (11, 0.9), (12, float("nan")),
                                  (12, 0.7)], "g long, v double")
    check(base.unionByName(tiny), accuracy=500)


def test_one_value_holding_a_third_of_the_rows(spark):
    df = spark.range(30000).select(F.lit(1).alias("g"),
                                   F.when(F.col("id") < 10000, F.lit(0.99))
                                   .otherwise(F.col("id") / 30000.0).alias("v"))
    check(df, accuracy=500)


def test_all_scores_tied(spark):
    df = spark.range(5000).select(F.lit(1).alias("g"), F.lit(0.42).alias("v"))
    check(df, accuracy=500)
