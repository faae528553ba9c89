"""Operators on the raw reading feed: current versions, validation and feed health.

Readings arrive in nightly files.  A reading can come twice (exact copies) or be
re-sent later with a corrected kW, so (meter_id, timestamp) is not unique in the
raw feed.  Every analysis works on the *current* readings: per key, the version
received last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsight.functions.expressions import clean_kw

KEY = ["meter_id", "timestamp"]


def shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(rows: DataFrame, *keys: str) -> DataFrame:
    """`rows` dealt by `keys` to as many tasks as `spark.sql.shuffle.partitions` says.

    Readings compress well: partitions that adaptive execution merges up to its
    advisory size hold millions of them, which take gigabytes once they are sorted or
    counted.  It leaves partitions alone whose number is given.
    """
    return rows.repartition(shuffle_tasks(rows.sparkSession), *keys)


def current_readings(readings: DataFrame, count_copies: bool = False, dealt: str | None = None, tasks: int | None = None,
                     also: dict[str, Column] | None = None) -> DataFrame:
    """Keep the current version of every (meter_id, timestamp) reading.

    The current version is the one with the latest `received_at`; on a tie the
    larger kW wins, a NULL kW ranking lowest.  Versions that tie on both are
    told apart by voltage, then tamper type, then the other columns in table
    order (NULL lowest), so the choice never depends on file order.  NaN kW
    counts as NULL.  The result has the columns of the input, so select the
    columns a job needs before calling this and the shuffle carries only those.
    With `count_copies`, a `copies` column counts the delivered rows of the key.
    `dealt` moves the readings once for this step and the next, instead of once for each:
    "by meter" puts each meter into one task, "by meter-day" each day of a meter, and
    "by date" gives each task a range of dates and meters, in order, as a table with a folder
    per date is written.  The last two add a `date` column.  The ranges of dates go to `tasks`
    tasks, or to as few as adaptive execution finds enough, which suits small deliveries.
    `also` names further aggregates over all versions of a reading to return.

    Implemented as an aggregate of `max(struct(order keys, row))`: Spark merges
    copies map-side before the shuffle, so a key that was re-sent many times
    never lands whole on one task.  With `dealt`, copies are merged after the shuffle.
    """
    if "received_at" not in readings.columns:
        raise ValueError("current_readings needs received_at")
    others = [c for c in readings.columns if c not in KEY]
    rank = {c: i for i, c in enumerate(TIE_ORDER)}
    payload = sorted([c for c in others if c not in ("received_at", "kW")],
                     key=lambda c: (rank.get(c, len(rank)), others.index(c)))
    rows = readings.withColumn("kW", clean_kw("kW")) if "kW" in readings.columns else readings
    order = [F.col("received_at").alias("_o1")]
    if "kW" in readings.columns:
        order += [F.col("kW").isNotNull().alias("_o2"), F.col("kW").alias("kW")]
    packed = F.struct(*order, *[F.col(c) for c in payload])
    aggs = [F.max(packed).alias("_v")]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    aggs += [value.alias(name) for name, value in (also or {}).items()]
    dated = dealt in ("by meter-day", "by date")
    if dated:
        rows = rows.withColumn("date", F.to_date("timestamp"))
    if dealt is None:
        keys = KEY
    elif dealt == "by meter":
        rows, keys = deal(rows, "meter_id"), KEY
    elif dealt == "by meter-day":
        rows, keys = deal(rows, "meter_id", "date"), ["meter_id", "date", "timestamp"]
    elif dealt == "by date":
        rows, keys = rows.repartitionByRange(*([tasks] if tasks else []), "date", "meter_id"), ["date", "meter_id", "timestamp"]
    else:
        raise ValueError("dealt must be 'by meter', 'by meter-day' or 'by date'")
    latest = rows.groupBy(*keys).agg(*aggs)
    extra = (["date"] if dated else []) + (["copies"] if count_copies else []) + list(also or {})
    picked = {c: F.col("_v")[c] for c in payload}
    picked["received_at"] = F.col("_v._o1")
    if "kW" in readings.columns:
        picked["kW"] = F.col("_v.kW")
    return latest.select(*KEY, *[picked[c].alias(c) for c in others], *extra)


# Order in which columns break ties between versions with equal received_at and kW.
TIE_ORDER = ["voltage", "tamper_type", "dt_id", "feeder_id", "zone", "sanctioned_load",
             "tariff_type", "billed_monthly_units", "temp", "is_holiday", "lat", "long",
             "source_file"]


def invalid_rules() -> list:
    """Validation rules for incoming rows, in the order they are checked."""
    return [
        ("meter_id_missing", F.col("meter_id").isNull()),
        ("timestamp_missing", F.col("timestamp").isNull()),
        ("negative_kw", F.col("kW") < 0),
        ("negative_voltage", F.col("voltage") < 0),
    ]


def broken_rule(df: DataFrame) -> DataFrame:
    """Add `broken_rule`: the first validation rule a row breaks, NULL if valid."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(invalid_rules()):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(expr)
    return df.withColumn("broken_rule", expr)


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with NaN kW as NULL, quarantined rows with the rule they broke)."""
    tagged = broken_rule(readings)
    valid = (tagged.filter(F.col("broken_rule").isNull()).drop("broken_rule")
             .withColumn("kW", clean_kw("kW")))
    bad = tagged.filter(F.col("broken_rule").isNotNull())
    return valid, bad


def late_arrivals_by_date(readings: DataFrame) -> DataFrame:
    """Per reading date: delivered rows, late rows, worst lateness, re-sent rows, meters.

    The rows are dealt by meter-day before their times are counted, one meter-day after
    another: nearly every reading has its own time, so a table of all times that a task
    reads would hold its whole input in memory.
    """
    r = deal(readings.select(
        "meter_id", "timestamp",
        F.to_date("timestamp").alias("date"),
        F.datediff(F.to_date("received_at"), F.to_date("timestamp")).alias("lateness_days")), "date", "meter_id")
    per_meter = (r.groupBy("date", "meter_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lateness_days") > 1).alias("late"),
                      F.max("lateness_days").alias("worst"),
                      F.size(F.collect_set(F.struct("timestamp"))).alias("keys")))
    return (per_meter.groupBy("date")
            .agg(F.sum("n").alias("rows"),
                 F.sum("late").alias("late_rows"),
                 F.max("worst").cast("int").alias("max_lateness_days"),
                 (F.sum("n") - F.sum("keys")).alias("resent_rows"),
                 F.count(F.lit(1)).alias("meters")))


def refresh_dates_per_file(readings: DataFrame) -> DataFrame:
    """For every delivered file, the reading dates it touches and whether they are late.

    `received_at` is the latest over all rows of the file.  The per-file window
    runs over the small (file, date) aggregate, never over raw rows.
    """
    per_date = (readings.groupBy("source_file", F.to_date("timestamp").alias("date"))
                .agg(F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("rows")))
    file_time = per_date.withColumn(
        "received_at", F.max("received_at").over(Window.partitionBy("source_file")))
    return file_time.select(
        "source_file", "date", "received_at", "rows",
        (F.datediff(F.to_date("received_at"), F.col("date")) > 1).alias("late"))


def orphan_references(readings: DataFrame, meter_master: DataFrame,
                      dt_master: DataFrame) -> DataFrame:
    """Meter and transformer ids used by readings but missing from the masters."""
    def orphans(kind, id_col, master):
        used = (readings.groupBy(F.col(id_col).alias("id"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.min("timestamp").alias("first_seen"),
                     F.max("timestamp").alias("last_seen")))
        known = master.select(F.col(id_col).alias("id")).distinct()
        return (used.join(known, "id", "left_anti")
                .select(F.lit(kind).alias("kind"), "id", "rows", "first_seen", "last_seen"))
    return orphans("meter", "meter_id", meter_master).unionByName(
        orphans("dt", "dt_id", dt_master))


def readings_profile(readings: DataFrame, dt_master: DataFrame,
                     theft_prefix: str = "H8") -> DataFrame:
    """One-row profile: size, meters, gaps, tampering, holidays, theft share, mean capacity.

    One pass over the readings: current versions are kept with their copy count,
    rolled up per meter, then over meters, so no distinct count is needed.
    """
    cur = current_readings(readings.select(
        "meter_id", "timestamp", "kW", "tamper_type", "is_holiday", "received_at"),
        count_copies=True)
    per_meter = cur.groupBy("meter_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("kW").isNull()).alias("missing_kw"),
        F.count_if(F.col("tamper_type").isNotNull()).alias("tamper_events"),
        F.count_if(F.col("is_holiday") == 1).alias("holiday_rows"))
    stats = per_meter.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("meters"),
        F.coalesce(F.sum("missing_kw"), F.lit(0)).cast("long").alias("missing_kw"),
        F.coalesce(F.sum("tamper_events"), F.lit(0)).cast("long").alias("tamper_events"),
        F.coalesce(F.sum("holiday_rows"), F.lit(0)).cast("long").alias("holiday_rows"),
        F.avg(F.col("meter_id").startswith(theft_prefix).cast("double")).alias("theft_share"))
    cap = (dt_master.groupBy("dt_id").agg(F.max("capacity_kW").alias("cap"))
           .agg(F.avg("cap").alias("mean_capacity_kw")))
    # Both sides are single-row aggregates; the constant key pairs their one row each.
    return (stats.withColumn("_k", F.lit(0)).join(cap.withColumn("_k", F.lit(0)), "_k")
            .select("raw_rows", "rows", "meters", "missing_kw", "tamper_events",
                    "holiday_rows", "theft_share", "mean_capacity_kw"))
