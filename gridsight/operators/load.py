"""Transformer (DT) load: hourly feature table, slot curves, peaks and breaches.

All operators take *current* readings (see `readings.current_readings`) unless
they say otherwise.  Loads are summed per transformer with partial (map-side)
aggregation, so a transformer carrying a large share of the meters is reduced
to one row per slot or hour before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.expressions import hour_start, iso_weekday


def dt_capacities(dt_master: DataFrame) -> DataFrame:
    """Usable capacity per transformer in kW: the largest of its master rows.

    The master lists upgraded transformers with old and new capacity, so taking
    the maximum keeps the join with it one-to-one.
    """
    return dt_master.groupBy("dt_id").agg(F.max("capacity_kW").alias("capacity"))


def hourly_load(current: DataFrame, load: str = "sum", slot_hours: float = 0.25) -> DataFrame:
    """Hourly load per (dt_id, zone, hour).

    With `load="sum"` (the project's convention) `mw` adds the hour's
    15-minute kW readings and divides by 1000, i.e. four times the mean power.
    `load="mean_power"` gives true MW-hours (kW x slot length / 1000).
    `temp` is the hour's mean temperature.
    """
    scale = 1.0 if load == "sum" else slot_hours
    if load not in ("sum", "mean_power"):
        raise ValueError("load must be 'sum' or 'mean_power'")
    return (current.groupBy("dt_id", "zone", hour_start("timestamp").alias("timestamp_hour"))
            .agg((F.sum("kW") * F.lit(scale) / F.lit(1000.0)).alias("mw"),
                 F.avg("temp").alias("temp")))


def with_capacity(hourly: DataFrame, dt_master: DataFrame) -> DataFrame:
    """Attach `capacity` (kW); a transformer missing from the master gets NULL.

    The capacity table has one row per transformer; Spark broadcasts it when its
    size estimate is under the broadcast threshold and shuffles otherwise.
    """
    return hourly.join(dt_capacities(dt_master), "dt_id", "left")


def with_lags(hourly: DataFrame, lags=(1, 24, 168), by: str = "rows") -> DataFrame:
    """`mw_lag<n>`: load n rows earlier for the same transformer.

    Lags count rows, not hours: after a missing hour the lag reaches one hour
    further back.  `by="time"` instead looks up exactly n hours earlier (NULL
    when that hour is absent).  A transformer's history is bounded by the time
    span, not by its number of meters, so one window partition per transformer
    stays small.
    """
    w = Window.partitionBy("dt_id").orderBy("timestamp_hour", "zone")
    out = hourly
    for n in lags:
        if by == "rows":
            out = out.withColumn(f"mw_lag{n}", F.lag("mw", n).over(w))
        elif by == "time":
            secs = F.unix_seconds(F.col("timestamp_hour").cast("timestamp"))
            wt = Window.partitionBy("dt_id").orderBy(secs).rangeBetween(-3600 * n, -3600 * n)
            out = out.withColumn(f"mw_lag{n}", F.first("mw").over(wt))
        else:
            raise ValueError("by must be 'rows' or 'time'")
    return out


def with_same_hour_stats(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Mean and sample deviation of load at the same hour on the previous days.

    The frame holds the rows of the same transformer and hour of day whose time
    is 1 to `days` days earlier, inclusive; the current row is excluded.  The
    deviation is NULL with fewer than two values.
    """
    day_no = F.unix_date(F.to_date("timestamp_hour"))
    w = (Window.partitionBy("dt_id", F.hour("timestamp_hour"))
         .orderBy(day_no).rangeBetween(-days, -1))
    return (hourly
            .withColumn(f"rolling_mean_{days}d", F.avg("mw").over(w))
            .withColumn(f"rolling_std_{days}d", F.stddev_samp("mw").over(w)))


def with_calendar(df: DataFrame, holidays=(), ts: str = "timestamp_hour") -> DataFrame:
    """hour, ISO day_of_week (Monday 1), is_weekend and is_holiday as 0/1 ints."""
    hol = [F.lit(d if isinstance(d, date) else date.fromisoformat(str(d))) for d in holidays]
    is_hol = F.to_date(F.col(ts)).isin(*hol) if hol else F.lit(False)
    return (df.withColumn("hour", F.hour(ts).cast("int"))
              .withColumn("day_of_week", iso_weekday(ts))
              .withColumn("is_weekend", (F.col("day_of_week") >= 6).cast("int"))
              .withColumn("is_holiday", is_hol.cast("int")))


def with_weather(df: DataFrame) -> DataFrame:
    """temp_squared: the square of the hour's mean temperature."""
    return df.withColumn("temp_squared", F.pow("temp", 2))


def dt_hourly(current: DataFrame, dt_master: DataFrame, holidays=(), lags=(1, 24, 168),
              days: int = 7, load: str = "sum") -> DataFrame:
    """The hourly transformer feature table.

    Aggregate to hours, attach capacity, then the per-transformer row lags and
    the same-hour statistics.  Both windows are partitioned by transformer
    first, so they share one exchange.
    """
    return hourly_features_from_load(hourly_load(current, load=load), dt_master, holidays,
                                     lags, days)


def hourly_features_from_load(hourly: DataFrame, dt_master: DataFrame, holidays=(),
                              lags=(1, 24, 168), days: int = 7, keep=()) -> DataFrame:
    """The hourly feature table from an hourly load table (dt_id, zone, timestamp_hour, mw, temp).

    Split from `dt_hourly` so an incremental refresh can keep the small hourly
    load table and rebuild features from it without rescanning readings.
    `keep` names extra input columns to carry through.
    """
    feats = with_same_hour_stats(with_lags(hourly, lags), days)
    feats = with_weather(with_calendar(feats, holidays))
    feats = with_capacity(feats, dt_master)
    cols = ["dt_id", "zone", "hour", "timestamp_hour", "mw", "capacity",
            *[f"mw_lag{n}" for n in lags], f"rolling_mean_{days}d", f"rolling_std_{days}d",
            "day_of_week", "is_weekend", "is_holiday", "temp", "temp_squared", *keep]
    return feats.select(*cols)


def slot_load(current: DataFrame) -> DataFrame:
    """True load per (dt_id, 15-minute slot): mw = sum kW / 1000, meters = rows."""
    return (current.groupBy("dt_id", "timestamp")
            .agg((F.sum("kW") / F.lit(1000.0)).alias("mw"),
                 F.count(F.lit(1)).alias("meters")))


def dt_load_curve(current: DataFrame, day) -> DataFrame:
    """Slot loads of every transformer on one day."""
    start = F.lit(day).cast("timestamp_ntz")
    day_rows = current.filter((F.col("timestamp") >= start)
                              & (F.col("timestamp") < start + F.expr("INTERVAL 1 DAY")))
    return slot_load(day_rows).select("dt_id", "timestamp", "mw", "meters")


def with_capacity_mw(df: DataFrame, dt_master: DataFrame) -> DataFrame:
    caps = dt_capacities(dt_master).select(
        "dt_id", (F.col("capacity") / F.lit(1000.0)).alias("capacity_mw"))
    return df.join(caps, "dt_id", "left")


def dt_daily_peak(current: DataFrame, dt_master: DataFrame) -> DataFrame:
    """Daily peak slot load per transformer, its earliest time, and the breach flag."""
    slots = slot_load(current).filter(F.col("mw").isNotNull())
    peaks = (slots.groupBy("dt_id", F.to_date("timestamp").alias("date"))
             .agg(F.min(F.struct((-F.col("mw")).alias("neg"), F.col("timestamp").alias("t")))
                  .alias("p"))
             .select("dt_id", "date", (-F.col("p.neg")).alias("peak_mw"),
                     F.col("p.t").alias("peak_time")))
    out = with_capacity_mw(peaks, dt_master)
    return out.select("dt_id", "date", "peak_mw", "peak_time", "capacity_mw",
                      (F.col("peak_mw") > F.col("capacity_mw")).alias("over_capacity"))


def breach_slots(current: DataFrame, dt_master: DataFrame) -> DataFrame:
    """Every slot in which a transformer's true load exceeded its capacity."""
    slots = with_capacity_mw(slot_load(current).select("dt_id", "timestamp", "mw"), dt_master)
    return (slots.filter(F.col("mw") > F.col("capacity_mw"))
            .select("dt_id", "timestamp", "mw", "capacity_mw"))


def overloaded_hours(current: DataFrame, dt_master: DataFrame) -> DataFrame:
    """Transformer-hours whose hourly load figure exceeds capacity."""
    hourly = with_capacity_mw(hourly_load(current), dt_master)
    return (hourly.filter(F.col("mw") > F.col("capacity_mw"))
            .select("dt_id", "zone", "timestamp_hour", "mw", "capacity_mw",
                    (F.col("mw") / F.col("capacity_mw") * 100).alias("load_pct")))


def rated_capacity(dt_master: DataFrame, meter_master: DataFrame,
                   headroom: float = 1.2) -> DataFrame:
    """Nameplate capacity beside the rating implied by the meters' sanctioned loads."""
    meters = (meter_master.groupBy("dt_id")
              .agg(F.count(F.lit(1)).alias("meters"),
                   F.sum("sanctioned_load").alias("sanctioned")))
    caps = dt_master.groupBy("dt_id").agg(F.max("capacity_kW").alias("capacity_kw"))
    return (caps.join(meters, "dt_id", "left")
            .select("dt_id", "capacity_kw",
                    F.coalesce(F.col("meters"), F.lit(0)).cast("long").alias("meters"),
                    F.round(F.col("sanctioned") * F.lit(headroom), 1).alias("rated_capacity_kw")))


def meters_on(meter_master: DataFrame, dt_ids) -> DataFrame:
    """Meters attached to the given transformers (a semi join; repeats add nothing)."""
    wanted = meter_master.sparkSession.createDataFrame(
        [(d,) for d in sorted(set(dt_ids))], "dt_id string")
    return (meter_master.join(wanted, "dt_id", "left_semi")
            .select("meter_id", "dt_id", "zone", "sanctioned_load"))
