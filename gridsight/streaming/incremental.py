"""Incremental upkeep of the readings table and the feature tables as files land.

A streaming query over the landing folder hands each batch of new files to
`foreachBatch`.  For every batch:

1. rows are validated; invalid rows go to a quarantine folder of the batch;
2. the batch's valid readings are merged by (meter_id, timestamp) into the
   date-partitioned readings table: a version replaces the stored one only when
   it was received later (ties: larger kW, NULL lowest).  Only the dates the
   batch touches are read and rewritten;
3. (refresh only) the daily meter features and the hourly transformer load of
   those dates are rebuilt from the merged table, and the hourly feature rows
   whose lags or same-hour frames reach a touched date are rewritten;
4. (with stored detectors) the anomaly scores and bands of those dates are
   recomputed from the refreshed features, without refitting.

Every step recomputes its partitions from stored state, so replaying a batch
after a failure gives the same tables; the stream's checkpoint records which
files and batches are done, so a restart resumes after the last finished batch.
Tables are published as a whole (`sources/published.py`), so no job overwrites a path it
is reading, and readers never miss a date, even if a batch stops halfway.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators.anomaly import (KEY, MODEL_SCHEMA, impute_features, score_meters,
                                        with_outlier_flag)
from gridsight.operators.load import hourly_features_from_load, hourly_load
from gridsight.operators.meters import DAILY_INPUT, meter_daily
from gridsight.operators.readings import current_readings, shuffle_tasks, split_valid
from gridsight.operators.risk import percentile_bands
from gridsight.schemas import READINGS
from gridsight.sources.published import PublishedTables
from gridsight.sources.sinks import materialize

STORED_COLUMNS = [f.name for f in READINGS.fields] + ["date"]
HOURLY_INPUT = ["dt_id", "zone", "timestamp", "kW", "temp"]


class TableSet(PublishedTables):
    """The tables the incremental jobs maintain, under one base folder."""
    readings = "readings_current"
    meter_daily = "meter_daily"
    hourly_load = "dt_hourly_load"
    dt_hourly = "dt_hourly"
    anomaly_scores = "anomaly_scores"

    @property
    def quarantine(self) -> str:
        return f"{self.base}/readings_quarantine"


def _dates(df: DataFrame, col: str = "date") -> list:
    """Distinct dates of a batch.  Bounded by the calendar, not by the data size;
    used as literal partition filters so scans prune to those folders."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def merged_readings(new: DataFrame, tables: TableSet, touched: list | None = None) -> tuple[DataFrame, list]:
    """Stored and `new` readings of the dates that `new` touches, in their current version, and these dates.

    `new` holds valid rows with their `date`; a reading may come in several versions.  Stored
    readings of those dates stay unless `new` has a later version.  Stored and new rows are moved
    once, into tasks of few dates each, so write them with `dealt`.
    """
    touched = _dates(new) if touched is None else touched
    return current_readings(_stored_and_new(new, tables, touched), dealt="by date").select(*STORED_COLUMNS), touched


def _tasks_for(spark: SparkSession, tables: TableSet, dates: list) -> int:
    """How many of `spark.sql.shuffle.partitions` tasks fall to the readings of `dates`, of all dates that are stored.

    Adaptive execution merges these readings, which compress well, into tasks too large to sort in memory.
    """
    stored = {*dates, *tables.dates(spark, tables.readings)}
    return max(1, math.ceil(shuffle_tasks(spark) * len(dates) / max(len(stored), 1)))


def merged_with_before(new: DataFrame, tables: TableSet) -> DataFrame:
    """The rows of `merged_readings` with `_before`: a struct of the kW that was stored, null for a new reading.

    What a delivery changed is thus known without comparing the readings before and after it.
    """
    touched = _dates(new)
    rows = _stored_and_new(new, tables, touched)
    before = F.max(F.when(F.col("_stored"), F.struct("kW")))
    return current_readings(rows, dealt="by date", tasks=_tasks_for(new.sparkSession, tables, touched), also={"_before": before}).select(
        *STORED_COLUMNS, "_before")


def _stored_and_new(new: DataFrame, tables: TableSet, touched: list) -> DataFrame:
    """All versions of the readings of the `touched` dates; `_stored` tells which are stored already."""
    columns = [f.name for f in READINGS.fields]
    stored = tables.read(new.sparkSession, tables.readings, touched)
    both = new.select(*columns, F.lit(False).alias("_stored"))
    return both if stored is None else stored.select(*columns, F.lit(True).alias("_stored")).unionByName(both)


def first_readings(valid: DataFrame, tables: TableSet) -> list:
    """Publish the current ones of `valid` rows where no readings are stored yet; returns their dates."""
    new = current_readings(valid.select(*[f.name for f in READINGS.fields]), dealt="by date", tasks=shuffle_tasks(valid.sparkSession))
    tables.publish(new.select(*STORED_COLUMNS), tables.readings, dealt=True)
    return tables.dates(valid.sparkSession, tables.readings)


def _last_received(rows: DataFrame) -> dict:
    """When the latest reading of each date was received; as many entries as the calendar has."""
    last = rows.groupBy("date").agg(F.max("received_at")).collect()
    return {day: received for day, received in last if day is not None}


def changed_dates(new: DataFrame, tables: TableSet) -> tuple[list, list]:
    """(dates on which `new` has a current reading that is not stored exactly so, all dates of `new`).

    A reading received later than every stored one of its date cannot be stored yet, so rows are
    compared only on the other dates: those of a repeated or overtaken delivery.
    """
    last = _last_received(new)
    stored = tables.read(new.sparkSession, tables.readings, sorted(last))
    if stored is None:
        return sorted(last), sorted(last)
    known = _last_received(stored)
    open_dates = [d for d, t in last.items() if d in known and (t is None or known[d] is not None and t <= known[d])]
    changed = set(last) - set(open_dates)
    if open_dates:
        rows = current_readings(new.filter(F.col("date").isin(*open_dates)).select(*[f.name for f in READINGS.fields]))
        rows = rows.withColumn("date", F.to_date("timestamp")).select(*STORED_COLUMNS)
        there = stored.filter(F.col("date").isin(*open_dates)).select(*STORED_COLUMNS)
        changed |= set(_dates(rows.exceptAll(there)))
    return sorted(changed), sorted(last)


def merge_readings(new: DataFrame, tables: TableSet) -> list:
    """Merge valid readings with their `date` into the stored ones and publish them; returns the dates of `new`.

    A delivery that is already stored publishes nothing, so repeating it takes no storage.
    """
    changed, dates = changed_dates(new, tables)
    if changed:
        rows, _ = merged_readings(new.filter(F.col("date").isin(*changed)), tables, changed)
        tables.publish(rows, tables.readings, dealt=True)
    return dates


def upsert_readings(batch: DataFrame, batch_id: int, tables: TableSet) -> list:
    """Merge one batch of raw rows into the readings table; returns the dates it touched."""
    valid, bad = split_valid(batch.select(*[f.name for f in READINGS.fields]))
    (bad.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite").parquet(f"{tables.quarantine}/batch={int(batch_id)}"))
    return merge_readings(valid.withColumn("date", F.to_date("timestamp")), tables)


def refresh_daily(spark: SparkSession, tables: TableSet, dates: list, batch_id: int,
                  s: Settings = DEFAULT, many: bool = False) -> None:
    """Rebuild the meter-day features of `dates` from the stored current readings.

    Every daily measure, run count and peer statistic depends only on the
    readings of its own date, so the touched dates are all that change.  With `many`
    readings, these get their share of tasks (see `_tasks_for`).
    """
    cur = tables.read(spark, tables.readings, dates)
    if many:
        cur = cur.select(*DAILY_INPUT, "date").repartition(_tasks_for(spark, tables, dates), "meter_id", "date")
    else:
        cur = cur.select(*DAILY_INPUT)
    daily = meter_daily(cur, night_hours=s.night_hours_feature, low_kw=s.low_load_kw,
                        longer_than=s.low_run_longer_than, prefix_length=s.peer_prefix_length,
                        theft_prefix=s.theft_prefix,
                        stage=lambda d: materialize(d, "refresh_daily_measures"))
    tables.publish(daily, tables.meter_daily)


def _lag_history(hourly_load: DataFrame, dates: list, max_lag: int, frame_days: int,
                 history_days: int | None) -> DataFrame:
    """The hourly load rows the features of the touched dates (and later) depend on.

    Row lags reach `max_lag` rows back and same-hour frames `frame_days` days.
    Reading from `history_days` before the first touched date is exact for a
    transformer with at least `max_lag` rows in that span; a transformer with
    fewer (long gaps) and with older rows takes its whole history.  One cheap
    emptiness check decides whether any does.  `history_days=None` reads all.
    """
    if history_days is None:
        return hourly_load
    if history_days < frame_days:
        raise ValueError("history_days must cover the same-hour frame")
    first = min(dates)
    start = first - timedelta(days=history_days)
    recent = hourly_load.filter(F.col("date") >= F.lit(start))
    enough = (recent.filter(F.col("date") < F.lit(first)).groupBy("dt_id").count()
              .filter(F.col("count") >= max_lag).select("dt_id"))
    older = hourly_load.filter(F.col("date") < F.lit(start)).select("dt_id").distinct()
    need_all = older.join(enough, "dt_id", "left_anti")
    if need_all.isEmpty():
        return recent
    return (recent.join(need_all, "dt_id", "left_anti")
            .unionByName(hourly_load.join(need_all, "dt_id", "left_semi")))


def refresh_hourly(spark: SparkSession, tables: TableSet, dates: list, batch_id: int,
                   dt_master: DataFrame, s: Settings = DEFAULT,
                   history_days: int | None = 14) -> list:
    """Rebuild hourly load for `dates`, then every hourly feature date that depends on them.

    Row lags and same-hour frames reach back in time, so a touched date also
    changes later rows: those with a touched date between them and their lag source
    (the row `n` rows earlier for the transformer), and those whose 1..`same_hour_days` day frame falls on a touched date.
    Their dates are found from the small hourly load table (one row per
    transformer-hour) and rewritten whole; only the history those rows depend
    on is read (see `_lag_history`).  Returns the rewritten feature dates.
    """
    cur = tables.read(spark, tables.readings, dates).select(*HOURLY_INPUT)
    load = hourly_load(cur).withColumn("date", F.to_date("timestamp_hour"))
    tables.publish(load, tables.hourly_load)
    hist = _lag_history(tables.read(spark, tables.hourly_load), dates, max(s.lags, default=0),
                        s.same_hour_days, history_days).drop("date")
    w = Window.partitionBy("dt_id").orderBy("timestamp_hour", "zone")
    srcs = [F.to_date(F.lag("timestamp_hour", n).over(w)).alias(f"_src{n}") for n in s.lags]
    hist = hist.select("*", *srcs)
    feats = hourly_features_from_load(hist, dt_master, s.holidays, s.lags, s.same_hour_days,
                                      keep=[f"_src{n}" for n in s.lags])
    day = F.to_date("timestamp_hour")
    hit = day.isin(*dates)
    changed = F.array(*[F.lit(d) for d in dates])
    for n in s.lags:
        # An hour added or removed between a row and its lag's source moves the source.
        since = F.col(f"_src{n}")
        hit = hit | F.exists(changed, lambda d: (d <= day) & (since.isNull() | (d >= since)))
    for k in range(1, s.same_hour_days + 1):
        hit = hit | F.date_sub(day, k).isin(*dates)
    feats = feats.withColumn("date", day)
    affected = _dates(feats.filter(hit))
    if affected:
        out = feats.filter(F.col("date").isin(*affected)).drop(*[f"_src{n}" for n in s.lags])
        tables.publish(out, tables.dt_hourly)
    return affected


def refresh_scores(spark: SparkSession, tables: TableSet, dates: list, batch_id: int,
                   detectors: DataFrame, s: Settings = DEFAULT) -> None:
    """Rescore the meter-days of `dates` with stored detectors and reband each date.

    The detectors are a model table as written by the detector fit (forest
    arrays and training cut-off per transformer); nothing is refitted.  Bands
    use the percentiles of each whole date, which the date's rows alone decide.
    """
    daily = tables.read(spark, tables.meter_daily, dates)
    feats = impute_features(daily)
    trees = detectors.select(*[f.name for f in MODEL_SCHEMA.fields])
    scored = with_outlier_flag(score_meters(feats, trees), detectors.select("dt_id", "cutoff"))
    scored = materialize(scored.join(daily.select(*KEY, "zone", "is_fraud_groundtruth"), KEY,
                                     "left"), "refresh_scores")
    banded = percentile_bands(scored, s.high_quantile, s.medium_quantile).select(
        "meter_id", "dt_id", "zone", "date", "score", "is_pred_anomaly", "risk_level",
        "is_fraud_groundtruth")
    tables.publish(banded, tables.anomaly_scores)


def ingest_files(stream: DataFrame, tables: TableSet, checkpoint: str,
                 refresh_features: bool = False, dt_master: DataFrame | None = None,
                 s: Settings = DEFAULT, available_now: bool = True,
                 detectors: DataFrame | None = None):
    """Run the file stream into the readings table (and the feature and score tables).

    With `refresh_features`, the daily and hourly feature tables follow each
    batch; with `detectors` (a stored detector model table) the anomaly scores
    of the touched dates are also recomputed.  With `available_now` the query
    processes every file present and stops; run it again later (same
    checkpoint) to pick up files that arrived since.
    """
    if refresh_features and dt_master is None:
        raise ValueError("refreshing features needs dt_master")
    if detectors is not None and not refresh_features:
        raise ValueError("refreshing scores needs refresh_features")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = upsert_readings(batch, batch_id, tables)
        if refresh_features and touched:
            # Neither table is built from the other, so their jobs share the executors.
            with ThreadPoolExecutor(2) as pool:
                both = [pool.submit(inheritable_thread_target(step)) for step in (
                    lambda: refresh_daily(spark, tables, touched, batch_id, s),
                    lambda: refresh_hourly(spark, tables, touched, batch_id, dt_master, s))]
            for refreshed in both:
                refreshed.result()
            if detectors is not None:
                refresh_scores(spark, tables, touched, batch_id, detectors, s)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
