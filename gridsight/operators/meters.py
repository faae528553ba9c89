"""Meter-level operators: the daily feature table and per-meter reports.

The daily table is built in one shuffle of the current readings by
(meter_id, date): the low-load run windows, the nine daily measures and the
join between them all reuse that partitioning.  A meter-day is bounded by the
number of slots in a day, so no partition grows with the number of meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.expressions import ratio, seeded_unit

DAILY_INPUT = ["meter_id", "dt_id", "zone", "tariff_type", "sanctioned_load",
               "billed_monthly_units", "timestamp", "kW", "voltage", "tamper_type",
               "received_at"]


def day_range(df: DataFrame, start, end=None, ts: str = "timestamp") -> DataFrame:
    """Rows with start <= ts < end (end defaults to one day after start).

    Written as a plain range on the raw column so Parquet scans skip row groups.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz") if end is not None else lo + F.expr("INTERVAL 1 DAY")
    return df.filter((F.col(ts) >= lo) & (F.col(ts) < hi))


def with_low_run_position(current: DataFrame, below: float = 0.05) -> DataFrame:
    """Add `_run_pos`: a low-load row's position in its run of low-load rows (else NULL).

    A run is a stretch of consecutive rows (in time order within the meter-day)
    with kW below `below`; a NULL kW ends it, an absent slot does not.  The
    position is the row's number in the day minus the number of the last
    non-low row before it, so one window (partitioned by meter-day, ordered by
    time) suffices and the daily aggregate can count runs longer than n as the
    rows at position n + 1.
    """
    day = Window.partitionBy("meter_id", "date").orderBy("timestamp")
    upto = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_low = F.coalesce(F.col("kW") < F.lit(below), F.lit(False))
    numbered = current.withColumn("_rn", F.row_number().over(day)).withColumn("_low", is_low)
    last_break = F.max(F.when(~F.col("_low"), F.col("_rn"))).over(upto)
    return (numbered
            .withColumn("_run_pos", F.when(F.col("_low"),
                                           F.col("_rn") - F.coalesce(last_break, F.lit(0))))
            .drop("_rn", "_low"))


def daily_usage(current: DataFrame, night_hours=(0, 6), slot_hours: float = 0.25,
                billing_days: float = 30.0, runs_longer_than: int | None = None) -> DataFrame:
    """The daily measures per (meter_id, dt_id, date).

    real_units_day is kWh (sum kW x slot length, NULL when every reading is
    missing; missing slots are not filled in).  billed_units_day spreads the
    monthly bill over `billing_days`.  night_units sums kW in hours
    [night_hours[0], night_hours[1]).  With `runs_longer_than` (and rows from
    `with_low_run_position`), zero_hours counts low-load runs longer than it.
    """
    h = F.hour("timestamp")
    in_night = (h >= night_hours[0]) & (h < night_hours[1])
    runs = []
    if runs_longer_than is not None:
        runs = [F.count_if(F.col("_run_pos") == runs_longer_than + 1).alias("zero_hours")]
    return (current.groupBy("meter_id", "dt_id", "date")
            .agg(*runs, F.max("zone").alias("zone"),
                 F.max("tariff_type").alias("tariff_type"),
                 F.max("sanctioned_load").alias("sanctioned_load"),
                 (F.sum("kW") * F.lit(slot_hours)).alias("real_units_day"),
                 (F.max("billed_monthly_units") / F.lit(billing_days)).alias("billed_units_day"),
                 (F.sum(F.when(in_night, F.col("kW")).otherwise(F.lit(0.0)))
                  * F.lit(slot_hours)).alias("night_units"),
                 F.max("kW").alias("max_kw"),
                 F.count_if(F.col("tamper_type").isNotNull() & (F.col("kW") > 1))
                  .alias("tamper_spikes"),
                 F.count_if((F.col("voltage") < 180) & (F.col("kW") > 1)).alias("voltage_drops"),
                 F.count(F.lit(1)).alias("readings")))


def with_meter_ratios(daily: DataFrame) -> DataFrame:
    """unit_lie_ratio, night_ratio and load_factor; a zero or NULL divisor gives NULL."""
    return (daily
            .withColumn("unit_lie_ratio", ratio("real_units_day", "billed_units_day"))
            .withColumn("night_ratio", ratio("night_units", "real_units_day"))
            .withColumn("load_factor", ratio("max_kw", "sanctioned_load")))


def with_peer_zscore(daily: DataFrame, prefix_length: int = 3, value: str = "real_units_day",
                     peer_col=None) -> DataFrame:
    """peer_zscore: how far a meter-day's energy sits from its peers', in deviations.

    Peers share the date and the first `prefix_length` characters of the meter
    id (or `peer_col` when given), self included.  NULL for a lone meter or a
    constant group.  The statistics are a grouped aggregate joined back, not an
    unordered window, so a large peer group is reduced map-side instead of
    landing in one task; the statistics table has one row per peer group and
    date, and Spark picks a broadcast join for it at run time.
    """
    key = peer_col if peer_col is not None else F.substring("meter_id", 1, prefix_length)
    keyed = daily.withColumn("_peer", key)
    stats = (keyed.groupBy("_peer", "date")
             .agg(F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_std")))
    return (keyed.join(stats, ["_peer", "date"], "left")
            .withColumn("peer_zscore", ratio(F.col(value) - F.col("_mean"), "_std"))
            .drop("_peer", "_mean", "_std"))


def with_label(df: DataFrame, prefix: str = "H8") -> DataFrame:
    """is_fraud_groundtruth: 1 for meter ids with the confirmed-theft prefix."""
    return df.withColumn("is_fraud_groundtruth",
                         F.col("meter_id").startswith(prefix).cast("int"))


METER_DAILY_COLUMNS = [
    "meter_id", "dt_id", "zone", "date", "tariff_type", "sanctioned_load", "real_units_day",
    "billed_units_day", "unit_lie_ratio", "night_ratio", "max_kw", "load_factor",
    "tamper_spikes", "zero_hours", "voltage_drops", "peer_zscore", "is_fraud_groundtruth",
]


def meter_daily(current: DataFrame, night_hours=(0, 6), low_kw: float = 0.05,
                longer_than: int = 16, prefix_length: int = 3, theft_prefix: str = "H8",
                keep_extra: bool = False, stage=None) -> DataFrame:
    """The daily meter feature table from current readings.

    The readings are shuffled once by (meter_id, date); the run window and the
    daily aggregate (which counts the runs) are both satisfied by that
    partitioning, so there is no join.  Runs are per (meter_id, date) and
    attach to each of the meter's transformers that day.  `keep_extra` keeps
    night_units and readings.

    The peer statistics are an aggregate of the daily rows joined back to them,
    so the daily rows are used twice.  `stage` (a function DataFrame ->
    DataFrame, e.g. writing them once as a table) is applied to the daily rows
    before that, so they are not computed twice.
    """
    dated = current if "date" in current.columns else current.withColumn("date", F.to_date("timestamp"))
    rows = with_low_run_position(dated, low_kw)
    daily = with_meter_ratios(daily_usage(rows, night_hours=night_hours,
                                          runs_longer_than=longer_than))
    # A run is counted where it gets long; the meter's other transformers have it too.
    meter_day = Window.partitionBy("meter_id", "date")
    daily = daily.withColumn("zero_hours", F.sum("zero_hours").over(meter_day))
    if stage is not None:
        daily = stage(daily)
    daily = with_label(with_peer_zscore(daily, prefix_length), theft_prefix)
    cols = METER_DAILY_COLUMNS + (["night_units", "readings"] if keep_extra else [])
    return daily.select(*cols)


def night_share(current: DataFrame, hours=(0, 5), theft_prefix: str = "H8") -> DataFrame:
    """Per meter over the whole period: kW drawn in the night hours over all kW."""
    h = F.hour("timestamp")
    night = (h >= hours[0]) & (h < hours[1])
    per = (current.groupBy("meter_id")
           .agg(F.sum("kW").alias("total_kw"),
                F.coalesce(F.sum(F.when(night, F.col("kW"))), F.lit(0.0)).alias("night_kw")))
    share = F.when(F.col("total_kw") > 0, F.col("night_kw") / F.col("total_kw")).otherwise(0.0)
    return per.select("meter_id", "total_kw", "night_kw", share.alias("night_share"),
                      F.col("meter_id").startswith(theft_prefix).alias("is_theft_id"))


def period_energy(current: DataFrame, slot_hours: float = 0.25) -> DataFrame:
    """kWh per meter over the period against the monthly bill."""
    per = (current.groupBy("meter_id")
           .agg((F.sum("kW") * F.lit(slot_hours)).alias("kwh"),
                F.max("billed_monthly_units").alias("billed_kwh"),
                F.count(F.lit(1)).alias("slots"),
                F.count_if(F.col("kW").isNull()).alias("missing")))
    return per.select("meter_id", "kwh", "billed_kwh",
                      ratio("kwh", "billed_kwh").alias("bill_ratio"), "slots", "missing")


def meter_curve(current: DataFrame, meter_id: str, day) -> DataFrame:
    """One meter's load curve on a day: HH:mm text, kW to 3 decimals, tamper marker.

    The meter id is compared as a value, never spliced into query text.
    """
    rows = day_range(current.filter(F.col("meter_id") == F.lit(meter_id)), day)
    return rows.select("timestamp", F.date_format("timestamp", "HH:mm").alias("time"),
                       F.round("kW", 3).alias("kW"), F.col("tamper_type").alias("tamper"))


def meter_history(current: DataFrame, meter_id: str, start, end) -> DataFrame:
    """A meter's readings with start <= timestamp < end."""
    rows = day_range(current.filter(F.col("meter_id") == F.lit(meter_id)), start, end)
    return rows.select("timestamp", "kW", "voltage", "tamper_type", "received_at")


def tamper_events(current: DataFrame) -> DataFrame:
    """Every reading that carries a tamper event, with load and voltage at the time."""
    return (current.filter(F.col("tamper_type").isNotNull())
            .select("meter_id", "dt_id", "zone", "timestamp", "tamper_type", "kW", "voltage"))


def enrich_readings(current: DataFrame, meter_master: DataFrame) -> DataFrame:
    """Attach the master's transformer, feeder, zone, tariff, load and position.

    The readings' own copies of these attributes are dropped; a reading whose
    meter is not in the master keeps NULLs and `in_master = false`.
    """
    attrs = meter_master.select(
        "meter_id", "dt_id", "feeder_id", "zone", "sanctioned_load", "tariff_type", "lat",
        "long", F.lit(True).alias("_in"))
    out = current.select("meter_id", "timestamp", "kW", "voltage", "tamper_type", "temp",
                         "is_holiday").join(attrs, "meter_id", "left")
    return out.select("meter_id", "timestamp", "kW", "voltage", "tamper_type", "temp",
                      "is_holiday", "dt_id", "feeder_id", "zone", "sanctioned_load",
                      "tariff_type", "lat", "long",
                      F.coalesce(F.col("_in"), F.lit(False)).alias("in_master"))


def sample_meters(meter_master: DataFrame, fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Repeatable sample: a meter is in when its seeded hash falls below `fraction`.

    The decision depends on (seed, meter_id) only, unlike `DataFrame.sample`,
    whose choice depends on partitioning.
    """
    return (meter_master.filter(seeded_unit(seed, "meter_id") < F.lit(fraction))
            .select("meter_id", "dt_id", "zone"))


def cohort_curves(current: DataFrame, day, n: int = 40, seed: int = 42) -> DataFrame:
    """Day curves of n meters chosen by seeded hash among those with readings that day.

    Choosing is a top-n over the day's distinct meters (a bounded sort of n
    rows per task), followed by a semi join; the curves themselves are not
    limited.
    """
    rows = day_range(current, day).select("meter_id", "timestamp", "kW")
    chosen = (rows.select("meter_id").distinct()
              .withColumn("_h", F.xxhash64(F.lit(seed), "meter_id"))
              .orderBy("_h", "meter_id").limit(n).select("meter_id"))
    return rows.join(chosen, "meter_id", "left_semi")


def find_meters(meter_master: DataFrame, text: str) -> DataFrame:
    """Meter ids containing `text` (case-sensitive, untrimmed); else the smallest id.

    `first` marks the smallest match (binary string order).  One aggregate
    finds both the smallest id and the smallest match; its single row is paired
    with the matches through a constant key.
    """
    ids = meter_master.select("meter_id").filter(F.col("meter_id").isNotNull()).distinct()
    hit = F.col("meter_id").contains(F.lit(text))
    summary = ids.agg(F.min("meter_id").alias("_smallest"),
                      F.min(F.when(hit, F.col("meter_id"))).alias("_first"))
    matched = (ids.filter(hit).withColumn("_k", F.lit(0))
               .join(summary.withColumn("_k", F.lit(0)), "_k")
               .select("meter_id", F.lit(True).alias("matched"),
                       (F.col("meter_id") == F.col("_first")).alias("first")))
    fallback = (summary.filter(F.col("_first").isNull() & F.col("_smallest").isNotNull())
                .select(F.col("_smallest").alias("meter_id"), F.lit(False).alias("matched"),
                        F.lit(True).alias("first")))
    return matched.unionByName(fallback)
