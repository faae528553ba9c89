"""Planted faults: known theft, overload, festival, clipping and gap patterns.

To measure whether the detectors and forecasts catch what they should, known
faults are planted into a readings table and the models are run on the
result.  Meters are assigned to cohorts by a seeded hash of their id, and every
random draw is a seeded hash of (seed, meter, time, purpose), so the planted
data depends only on the seed and the keys - never on partitioning, row order
or the other rows - and any readings table of any size can be used.

Patterns (hours are clock hours with minutes, h = hour + minute / 60):

- theft: 1.5 to 3 kW added while h < 5; load between 06:00 and 22:00 scaled
  by 0.3; while 1 <= h < 4 and kW > 1.5 a `neutral_disconnect` tamper event
  with 180-200 V; the month is billed at real use / 1.8;
- overload: 3 kW added per meter of the chosen transformers while 18 <= h < 22;
- festival: load doubled on the holidays;
- clipping: after the patterns, kW is kept within [0, 3 x sanctioned load];
- billing: every meter's month is re-billed from the planted load (theft
  meters at 1/1.8, others at 0.9 to 1.1 times their use, 1 decimal);
- gaps: 20% of a gap meter's slots lose kW and voltage, after billing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.expressions import seeded_unit

TAMPER_TYPE = "neutral_disconnect"


def assign_cohorts(meters: DataFrame, theft: float = 0.03, gap: float = 0.01,
                   festival: float = 0.30, seed: int = 42) -> DataFrame:
    """One row per meter id with theft, gap and festival flags.

    Theft and gap come from one hash draw split into disjoint ranges
    [0, theft) and [theft, theft + gap); festival from an independent draw.
    """
    ids = meters.select("meter_id").filter(F.col("meter_id").isNotNull()).distinct()
    u = seeded_unit(seed, "meter_id", F.lit("cohort"))
    v = seeded_unit(seed, "meter_id", F.lit("festival"))
    return ids.select("meter_id",
                      (u < F.lit(theft)).alias("theft"),
                      ((u >= F.lit(theft)) & (u < F.lit(theft + gap))).alias("gap"),
                      (v < F.lit(festival)).alias("festival"))


def choose_transformers(transformers: DataFrame, share: float = 0.1, seed: int = 42) -> DataFrame:
    """Transformers picked for a planted overload: seeded hash of the id below `share`."""
    ids = transformers.select("dt_id").filter(F.col("dt_id").isNotNull()).distinct()
    return ids.filter(seeded_unit(seed, "dt_id", F.lit("overload")) < F.lit(share))


def inject_faults(readings: DataFrame, cohorts: DataFrame, overload_dts: DataFrame,
                  holidays=(), seed: int = 42, overload_kw: float = 3.0,
                  festival_factor: float = 2.0, clip_multiple: float = 3.0,
                  gap_share: float = 0.2, theft_bill_factor: float = 1.8) -> DataFrame:
    """Plant the cohorts' patterns into `readings` and re-bill every meter-month.

    Pass one row per reading (current versions): billing sums the rows given.
    Returns the readings' columns.  Meters without a cohort row are left as
    they are apart from clipping and re-billing.  The cohort and transformer
    tables are joined by key; Spark broadcasts them only when they are small.
    """
    cols = readings.columns
    flags = cohorts.select("meter_id", "theft", "gap", "festival")
    over = overload_dts.select("dt_id", F.lit(True).alias("_over")).distinct()
    rows = (readings.join(flags, "meter_id", "left").join(over, "dt_id", "left")
            .withColumn("_over", F.coalesce("_over", F.lit(False))))
    for c in ("theft", "gap", "festival"):
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(False)))

    h = F.hour("timestamp") + F.minute("timestamp") / F.lit(60.0)
    draw = lambda purpose: seeded_unit(seed, "meter_id", "timestamp", F.lit(purpose))
    kw = F.col("kW")
    # Theft: night load added, daytime load cut, tamper events with low voltage.
    night, day = h < 5, (h >= 6) & (h <= 22)
    kw = F.when(F.col("theft") & night, kw + F.lit(1.5) + F.lit(1.5) * draw("night")) \
        .when(F.col("theft") & day, kw * F.lit(0.3)).otherwise(kw)
    rows = rows.withColumn("kW", kw)
    tamper = F.col("theft") & (h >= 1) & (h < 4) & (F.col("kW") > 1.5)
    rows = (rows.withColumn("tamper_type", F.when(tamper, F.lit(TAMPER_TYPE))
                            .otherwise(F.col("tamper_type")))
                .withColumn("voltage", F.when(tamper & F.col("voltage").isNotNull(),
                                              F.lit(180.0) + F.lit(20.0) * draw("voltage"))
                            .otherwise(F.col("voltage"))))
    # Overload and festival patterns.
    rows = rows.withColumn("kW", F.when(F.col("_over") & (h >= 18) & (h < 22),
                                        F.col("kW") + F.lit(overload_kw))
                           .otherwise(F.col("kW")))
    if holidays:
        hol = F.to_date("timestamp").isin(*[F.lit(d) for d in holidays])
        rows = rows.withColumn("kW", F.when(F.col("festival") & hol,
                                            F.col("kW") * F.lit(festival_factor))
                               .otherwise(F.col("kW")))
    # Clipping keeps NULL as NULL (greatest/least skip NULL arguments).
    clipped = F.least(F.greatest(F.col("kW"), F.lit(0.0)),
                      F.col("sanctioned_load") * F.lit(clip_multiple))
    rows = rows.withColumn("kW", F.when(F.col("kW").isNull(), F.lit(None).cast("double"))
                           .otherwise(clipped))
    # Re-bill each meter-month from the planted load.  A window over the
    # meter-month (bounded by the slots in a month) needs one shuffle of the
    # rows, where an aggregate joined back would need two.
    month = F.date_trunc("month", "timestamp").cast("timestamp_ntz")
    rows = rows.withColumn("_month", month)
    meter_month = Window.partitionBy("meter_id", "_month")
    real = F.sum("kW").over(meter_month) * F.lit(0.25)
    factor = F.lit(0.9) + F.lit(0.2) * seeded_unit(seed, "meter_id", "_month", F.lit("bill"))
    bill = F.round(F.when(F.col("theft"), real / F.lit(theft_bill_factor))
                   .otherwise(real * factor), 1)
    rows = rows.withColumn("billed_monthly_units", F.coalesce(bill, "billed_monthly_units"))
    # Gaps are cut after billing, as a meter that stops reporting is still billed.
    gap = F.col("gap") & (draw("gap") < F.lit(gap_share))
    rows = (rows.withColumn("kW", F.when(gap, F.lit(None).cast("double")).otherwise(F.col("kW")))
                .withColumn("voltage", F.when(gap, F.lit(None).cast("double"))
                            .otherwise(F.col("voltage"))))
    return rows.select(*cols)
