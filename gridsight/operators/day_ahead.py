"""Forecast a whole day of transformer load from the days before it.

Nothing of the forecast day is needed, neither load nor temperature.  Each hour's load is
a blend of what the same hour had before: the last day, the mean of the last week and the
mean of the last four such weekdays.  One set of weights serves all transformers.  It is
fitted on every earlier day, forecast in the same way, so it costs one aggregate however
many transformers there are.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.expressions import iso_weekday

PREDICTORS = ["last_day", "last_week", "weekdays"]


def forecast_hours(load: DataFrame, day: date) -> DataFrame:
    """`load` before `day`, and a row without load for each of its pairs of transformer and zone in every hour of `day`."""
    start = F.lit(day).cast("timestamp_ntz")
    earlier = load.filter(F.col("timestamp_hour") < start).select("dt_id", "zone", "timestamp_hour", "mw")
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")
    ahead = earlier.select("dt_id", "zone").distinct().select("*", hours).select(
        "dt_id", "zone", (start + F.make_dt_interval(hours=F.col("h"))).alias("timestamp_hour"))
    return earlier.unionByName(ahead, allowMissingColumns=True)


def with_predictors(rows: DataFrame, holidays=()) -> DataFrame:
    """What each row's hour had on earlier days; NULL where nothing is known.

    Holidays say little about other days, so only a pair without other days uses them.
    """
    t = F.col("timestamp_hour")
    special = F.to_date(t).isin([F.lit(d) for d in holidays]) if holidays else F.lit(False)
    rows = rows.withColumn("usual", F.when(~special, F.col("mw")))
    day = F.unix_date(F.to_date(t))
    same_hour = Window.partitionBy("dt_id", "zone", F.hour(t)).orderBy(day)
    weekday = Window.partitionBy("dt_id", "zone", F.hour(t), iso_weekday("timestamp_hour")).orderBy(day)
    pair = Window.partitionBy("dt_id", "zone").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    ever = same_hour.rangeBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.avg("usual").over(ever), F.avg("usual").over(pair), F.avg("mw").over(pair))
    last_week = F.coalesce(F.avg("usual").over(same_hour.rangeBetween(-7, -1)), known)
    return (rows.withColumn("last_week", last_week)
            .withColumn("last_day", F.coalesce(F.last("usual", ignorenulls=True).over(ever), "last_week"))
            .withColumn("weekdays", F.coalesce(F.avg("usual").over(weekday.rangeBetween(-28, -1)), "last_week")))


def blend_weights(rows: DataFrame) -> list[float]:
    """Non-negative weights of `PREDICTORS` with the least squared error on the rows whose load is known.

    Only sums of products leave the tasks.  Of the few subsets of predictors, the best one
    whose weights are all positive wins.  Without known rows, last week's mean stands alone.
    """
    names = [*PREDICTORS, "usual"]
    known = rows.filter(F.col("usual").isNotNull() & F.col("last_week").isNotNull())
    sums = known.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a in names for b in names]).first()
    best = (np.inf, [float(p == "last_week") for p in PREDICTORS])
    if sums[0] is None:
        return best[1]
    products = np.array([[sums[f"{a}*{b}"] for b in names] for a in names])
    gram, wanted, total = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    for size in range(1, len(PREDICTORS) + 1):
        for chosen in map(list, combinations(range(len(PREDICTORS)), size)):
            weights = np.zeros(len(PREDICTORS))
            weights[chosen] = np.linalg.lstsq(gram[np.ix_(chosen, chosen)], wanted[chosen], rcond=None)[0]
            error = total - 2 * weights @ wanted + weights @ gram @ weights
            if (weights >= 0).all() and error < best[0] * (1 - 1e-9):
                best = (error, [round(float(w), 4) for w in weights])
    return best[1]


def forecast_day(load: DataFrame, day: date, holidays=()) -> DataFrame:
    """`mw_pred` for each of the 24 hours of `day` and each transformer and zone with load before it.

    `load` is hourly load (dt_id, zone, timestamp_hour, mw); its rows from `day` on are
    not used.  NULL only where the pair never had a load.
    """
    rows = with_predictors(forecast_hours(load, day), holidays)
    weights = blend_weights(rows)
    blend = sum((F.lit(w) * F.col(p) for w, p in zip(weights, PREDICTORS)), F.lit(0.0))
    return (rows.filter(F.col("timestamp_hour") >= F.lit(day).cast("timestamp_ntz"))
            .select("dt_id", "zone", "timestamp_hour", F.when(blend < 0, 0.0).otherwise(F.round(blend, 6)).alias("mw_pred")))


def zone_overloads(forecast: DataFrame, load: DataFrame, day: date, weeks: int = 4) -> DataFrame:
    """Each zone's forecast hours against its capacity and the same weekday's usual load, with a message where it is exceeded.

    `forecast` has mw_pred and capacity_mw; only rows with both count.  The usual load is
    that of the same transformers, averaged over the last `weeks` such weekdays that have any.
    """
    hour = F.hour("timestamp_hour").alias("hour")
    rows = forecast.filter("mw_pred is not null and capacity_mw is not null").select("dt_id", "zone", hour, "mw_pred", "capacity_mw")
    ago = F.datediff(F.lit(day), F.to_date("timestamp_hour"))
    past = load.filter((ago > 0) & (ago <= 7 * weeks) & (ago % 7 == 0)).select("dt_id", "zone", hour, ago.alias("ago"), "mw")
    usual = (past.join(rows.select("dt_id", "zone", "hour"), ["dt_id", "zone", "hour"], "left_semi")
             .groupBy("zone", "hour", "ago").agg(F.sum("mw").alias("mw")).groupBy("zone", "hour").agg(F.avg("mw").alias("usual_mw")))
    total = rows.groupBy("zone", "hour").agg(F.sum("mw_pred").alias("mw_pred"), F.sum("capacity_mw").alias("capacity_mw"))
    out = (total.join(usual, ["zone", "hour"], "left")
           .withColumn("spike_pct", (F.try_divide("mw_pred", F.nullif("usual_mw", F.lit(0.0))) - 1) * 100)
           .withColumn("overloaded", F.col("mw_pred") > F.col("capacity_mw")))
    clock = F.concat(((F.col("hour") + 11) % 12 + 1).cast("string"), F.when(F.col("hour") < 12, "AM").otherwise("PM"))
    what = F.format_string("Zone %s: %.3fMW predicted %s vs %.3fMW capacity.", "zone", "mw_pred", clock, "capacity_mw")
    why = F.when(F.col("spike_pct") > 0, F.format_string(f" Reason: %.0f%% spike vs last {weeks} {day:%A}s.", "spike_pct"))
    message = F.when(F.col("overloaded"), F.concat(what, F.coalesce(why, F.lit(""))))
    return out.select("zone", F.col("hour").cast("int").alias("hour"), "mw_pred", "capacity_mw", "usual_mw", "spike_pct", "overloaded",
                      message.alias("message"))


def alert_review(forecasts: DataFrame, load: DataFrame, red: float = 0.9) -> DataFrame:
    """How stored forecasts (with `capacity_mw` and `risk_level`) compare with the load that followed.

    A row for each transformer, zone and date: hours where all is known, those that were
    overloaded, those that the forecast called Red, and those that were both.
    """
    known = forecasts.join(load.select("dt_id", "zone", "timestamp_hour", "mw"), ["dt_id", "zone", "timestamp_hour"]).filter(
        "mw is not null and mw_pred is not null and capacity_mw is not null")
    over, alert = F.col("mw") > F.lit(red) * F.col("capacity_mw"), F.col("risk_level") == "Red"
    return known.groupBy("dt_id", "zone", F.to_date("timestamp_hour").alias("date")).agg(
        F.count("*").alias("hours"), F.count_if(over).alias("overload_hours"), F.count_if(alert).alias("alert_hours"),
        F.count_if(over & alert).alias("caught_hours"), F.avg(F.abs(F.col("mw_pred") - F.col("mw"))).alias("mean_error"))
