"""Exact percentiles of very large groups without holding a group in one task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer; a day of scores for every meter of a large distributor
would not fit.  The exact value is found instead in three passes that
each keep bounded state:

1. per group, the count n and approximate quantiles just below and just above
   each wanted quantile (`percentile_approx`, whose rank error is at most
   n / accuracy), giving a narrow value interval that surely holds the wanted
   ranks;
2. per group, how many values lie below each interval;
3. the values inside the intervals, aggregated by value (so a block of tied
   values becomes one row), and a running count over them per group and
   quantile to read off the values at the wanted ranks.

Results interpolate linearly between the values at ranks floor(q(n-1)) and the
next one, as Spark's `percentile`, NumPy's default and DuckDB's
`quantile_cont` do.  In small groups a wanted rank can lie one value outside its
interval, so the nearest value on either side is kept as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _name(q: float) -> str:
    return f"p{int(round(q * 100))}"


def exact_percentiles(df: DataFrame, value: str, quantiles, by=("date",),
                      accuracy: int = 100_000, names=None) -> DataFrame:
    """One row per group: `by` columns, `scores` (count of values) and one column per quantile.

    NULL and NaN values are left out.  Column names default to p<100 q>.
    """
    by = list(by)
    names = list(names) if names else [_name(q) for q in quantiles]
    v = F.col("_v")
    rows = (df.select(*by, F.col(value).cast("double").alias("_v"))
            .filter(v.isNotNull() & ~F.isnan(v)))
    margin = 4.0 / accuracy
    probes = []
    for q in quantiles:
        probes += [max(0.0, q - margin), min(1.0, q + margin)]

    stats = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in probes]), accuracy).alias("_probe"))
    lo = lambda i: F.col("_probe")[2 * i]
    hi = lambda i: F.col("_probe")[2 * i + 1]
    # Stats hold one row per group; Spark broadcasts them when they are small.
    joined = rows.join(stats, by)

    # Pass 2: how many values lie below each interval, and its neighbours.
    per_group = joined.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[F.count_if(v < lo(i)).alias(f"_below{i}") for i in range(len(quantiles))],
        *[F.max(F.when(v < lo(i), v)).alias(f"_prev{i}") for i in range(len(quantiles))],
        *[F.min(F.when(v > hi(i), v)).alias(f"_next{i}") for i in range(len(quantiles))])

    # Pass 3: distinct values inside the intervals, with their counts.
    inside = [(v >= lo(i)) & (v <= hi(i)) for i in range(len(quantiles))]
    any_inside = inside[0]
    for cond in inside[1:]:
        any_inside = any_inside | cond
    which = F.filter(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(inside)]),
                     lambda x: x.isNotNull())
    cand = (joined.filter(any_inside)
            .groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"), F.first(which).alias("_qs"))
            .select(*by, "_v", "_c", F.explode("_qs").alias("_qi")))
    w = (Window.partitionBy(*by, "_qi").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cand = cand.withColumn("_cum", F.sum("_c").over(w))

    # Wanted ranks per group and quantile, relative to the start of its interval.
    qs = F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(float(q)).alias("_q"),
                            F.col(f"_below{i}").alias("_below"),
                            F.col(f"_prev{i}").alias("_prev"), F.col(f"_next{i}").alias("_next"))
                   for i, q in enumerate(quantiles)])
    targets = per_group.select(*by, "_n", F.explode(qs).alias("t")).select(*by, "_n", "t.*")
    pos = F.col("_q") * (F.col("_n") - 1)
    targets = (targets.withColumn("_r0", F.floor(pos).cast("long"))
               .withColumn("_frac", pos - F.floor(pos))
               .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("_n") - 1)))
    hit = lambda r: ((F.col("_cum") - F.col("_c") <= F.col(r) - F.col("_below"))
                     & (F.col(r) - F.col("_below") < F.col("_cum")))
    at = lambda r: F.coalesce(F.max(F.when(hit(r), v)), F.first(
        F.when(F.col(r) < F.col("_below"), F.col("_prev")).otherwise(F.col("_next"))))
    picked = (cand.join(targets, [*by, "_qi"])
              .groupBy(*by, "_qi")
              .agg(at("_r0").alias("_v0"),
                   at("_r1").alias("_v1"),
                   F.first("_frac").alias("_frac"))
              .select(*by, "_qi", (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
                      .alias("_value")))
    values = picked.groupBy(*by).agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_value"))).alias(n)
          for i, n in enumerate(names)])

    out = per_group.join(values, by)
    return out.select(*by, F.col("_n").alias("scores"), *names)
