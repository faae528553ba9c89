"""Long spells of almost no load, and how many neighbours were dark at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dead_spells(current: DataFrame, below: float = 0.05, longer_than: int = 16) -> DataFrame:
    """Runs of more than `longer_than` consecutive readings of a meter with kW under `below`.

    A missing kW ends a run; an absent slot, midnight or another transformer does
    not.  `dt_id` is that of the first reading.
    """
    upto = Window.partitionBy("meter_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low = F.coalesce(F.col("kW") < below, F.lit(False))
    return (current.withColumn("low", low).withColumn("run", F.count_if(~F.col("low")).over(upto)).filter("low")
            .groupBy("meter_id", "run")
            .agg(F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
                 F.min(F.struct("timestamp", "dt_id"))["dt_id"].alias("dt_id"), F.count(F.lit(1)).alias("slots"))
            .filter(F.col("slots") > longer_than).drop("run"))


def _first_signs(current: DataFrame, below: float) -> DataFrame:
    """`n` meters of a transformer that gave a sign at `timestamp` and the one before at `before`.

    There are two kinds of signs: a reading with a kW, and one that is not dark.
    """
    earlier = (Window.partitionBy("meter_id", "dt_id").orderBy("timestamp")
               .rowsBetween(Window.unboundedPreceding, -1))
    lit = F.col("kW") >= below
    signs = F.array(
        F.struct(F.lit(False).alias("lit"), F.max(F.when(F.col("kW").isNotNull(), F.col("timestamp"))).over(earlier)
                 .alias("before")),
        F.struct(lit.alias("lit"), F.max(F.when(lit, F.col("timestamp"))).over(earlier).alias("before")))
    return (current.withColumn("signs", signs).filter("kW is not null")
            .select("dt_id", "timestamp", F.posexplode("signs").alias("kind", "sign"))
            .filter("kind = 0 or sign.lit")
            .groupBy("dt_id", "timestamp", "kind", "sign.before").agg(F.count(F.lit(1)).alias("n")))


def with_dark_neighbours(spells: DataFrame, current: DataFrame, below: float = 0.05) -> DataFrame:
    """Add the transformer's other meters read during each spell, and those dark throughout.

    A meter gave a sign during a spell if exactly one of its signs in the spell has
    none before it in the spell.  So it is enough to count meters by the times of a
    sign and the one before: that table grows with the calendar, not with the
    number of meters, and it is compared once with each distinct span, day by day.
    The meter itself is one of those read and never lit.
    """
    span = ["dt_id", "start_time", "end_time"]
    days = F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day")
    signs = _first_signs(current, below).withColumn("day", F.to_date("timestamp"))
    counted = (spells.select(*span).distinct().select(*span, days).join(signs, ["dt_id", "day"])
               .filter("timestamp between start_time and end_time and (before is null or before < start_time)")
               .groupBy(*span).agg((F.sum(F.when(F.col("kind") == 0, F.col("n"))) - 1).alias("neighbours"),
                                   F.coalesce(F.sum(F.when(F.col("kind") == 1, F.col("n"))), F.lit(0)).alias("lit")))
    dark = F.col("neighbours") - F.col("lit")
    return spells.join(counted, span).select(
        "meter_id", "start_time", "end_time", "dt_id", "slots", "neighbours", dark.alias("dark_neighbours"),
        F.try_divide(dark, "neighbours").alias("dark_share"))
