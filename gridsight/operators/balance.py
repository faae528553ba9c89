"""Energy balance: what a transformer delivered against what its meters report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.functions.expressions import clean_kw, hour_start, ratio


def delivered_hours(energy: DataFrame) -> DataFrame:
    """`dt_id`, `hour_start` and `kwh` of the hours that every circuit of a transformer reports.

    Of a circuit's deliveries for an hour the one received last counts, ties to the
    larger energy_id.  An hour that any circuit lacks would show a false loss, so it
    is left out.
    """
    latest = (energy.withColumn("kwh", clean_kw("kwh")).groupBy("dt_id", "circuit", "hour_start")
              .agg(F.max(F.struct("received_at", "energy_id", "kwh"))["kwh"].alias("kwh")))
    circuits = latest.select("dt_id", "circuit").distinct().groupBy("dt_id").agg(F.count(F.lit(1)).alias("circuits"))
    hours = latest.groupBy("dt_id", "hour_start").agg(F.sum("kwh").alias("kwh"), F.count("kwh").alias("reported"))
    return hours.join(circuits, "dt_id").filter("reported = circuits").select("dt_id", "hour_start", "kwh")


def feeder_balance(current: DataFrame, energy: DataFrame, slot_hours: float = 0.25) -> DataFrame:
    """Delivered and metered energy, and the loss between them, per transformer and day.

    Readings are summed per meter and hour before they meet the delivered hours, and
    per meter and day before meters are counted, so no distinct count is needed.
    """
    hours = delivered_hours(energy)
    metered = (current.groupBy("dt_id", "meter_id", hour_start("timestamp").alias("hour_start"))
               .agg(F.sum("kW").alias("kw"), F.count_if(F.col("kW").isNull()).alias("missing"))
               .join(hours.select("dt_id", "hour_start"), ["dt_id", "hour_start"])
               .groupBy("dt_id", F.to_date("hour_start").alias("date"), "meter_id")
               .agg(F.sum("kw").alias("kw"), F.sum("missing").alias("missing"))
               .groupBy("dt_id", "date")
               .agg((F.sum("kw") * F.lit(slot_hours)).alias("metered_kwh"), F.count(F.lit(1)).alias("meters"),
                    F.sum("missing").alias("missing_kw")))
    days = hours.groupBy("dt_id", F.to_date("hour_start").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("kwh").alias("delivered_kwh"))
    loss = F.col("delivered_kwh") - F.col("metered_kwh")
    return days.join(metered, ["dt_id", "date"], "left").select(
        "dt_id", "date", "hours", "delivered_kwh", "metered_kwh", loss.alias("loss_kwh"),
        (ratio(loss, "delivered_kwh") * 100).alias("loss_pct"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("meters", "missing_kw")])
