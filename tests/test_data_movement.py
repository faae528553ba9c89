"""Readings are moved and computed once where one job uses them several times."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gridsight.operators import anomaly
from gridsight.operators.readings import current_readings, late_arrivals_by_date
from gridsight.plans import common, feed_jobs, nightly
from gridsight.schemas import READINGS
from gridsight.streaming.incremental import TableSet, upsert_readings


@pytest.fixture(scope="module")
def rows(spark):
    """Two days of three meters, the first reading sent again with another load."""
    start, out = datetime(2026, 3, 1), []
    for meter in ("M1", "M2", "M3"):
        for k in range(0, 192, 4):
            t = start + timedelta(minutes=15 * k)
            out.append((meter, t, t + timedelta(days=1), float(k)))
    out.append(("M1", start, start + timedelta(days=3), 7.5))
    made = spark.createDataFrame(out, "meter_id string, timestamp timestamp_ntz, received_at timestamp_ntz, kW double")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in READINGS.fields if f.name not in made.columns]
    return made.select("*", *blank).select(*[f.name for f in READINGS.fields])


def moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_daily_measures_move_the_readings_once(spark, rows, tmp_path, monkeypatch):
    rows.write.parquet(str(tmp_path / "readings.parquet"))
    staged = []
    monkeypatch.setattr(common, "materialize", lambda df, name: staged.append(df) or df)
    assert common.daily_features(spark, str(tmp_path)).count() == 6
    assert [moves(df) for df in staged] == [1]


@pytest.mark.parametrize("dealt", ["by meter", "by meter-day", "by date"])
def test_current_readings_are_the_same_however_they_are_dealt(rows, dealt):
    plain = current_readings(rows)
    other = current_readings(rows, dealt=dealt).select(*plain.columns)
    assert plain.count() == 144 and plain.exceptAll(other).isEmpty() and other.exceptAll(plain).isEmpty()


def test_first_readings_are_written_from_one_move(spark, rows, tmp_path, monkeypatch):
    tables, written = TableSet(str(tmp_path)), []
    publish = TableSet.publish
    monkeypatch.setattr(TableSet, "publish", lambda self, df, *a, **k: written.append(df) or publish(self, df, *a, **k))
    assert feed_jobs.ingest_batch(rows, tables) == [date(2026, 3, 1), date(2026, 3, 2)]
    assert [moves(df) for df in written] == [1]
    assert tables.read(spark, tables.readings).count() == 144


def test_a_later_delivery_is_merged_in_one_move(spark, rows, tmp_path, monkeypatch):
    tables, written = TableSet(str(tmp_path)), []
    feed_jobs.ingest_batch(rows, tables)
    publish = TableSet.publish
    monkeypatch.setattr(TableSet, "publish", lambda self, df, *a, **k: written.append(df) or publish(self, df, *a, **k))
    later = rows.filter("meter_id = 'M2'").withColumns({"kW": F.lit(9.0), "received_at": F.expr("received_at + INTERVAL 9 DAYS")})
    assert upsert_readings(later.unionByName(rows), 0, tables) == [date(2026, 3, 1), date(2026, 3, 2)]
    assert [moves(df) for df in written] == [1]
    stored = tables.read(spark, tables.readings)
    assert stored.count() == 144 and stored.filter("kW = 9 and meter_id = 'M2'").count() == 48
    assert upsert_readings(later, 1, tables) == [date(2026, 3, 1), date(2026, 3, 2)] and len(written) == 1


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    spark.range(100).withColumn("night", F.col("id")).write.partitionBy("night").parquet(str(tmp_path / "nights"))
    group = f"listing {tmp_path}"
    spark.sparkContext.setJobGroup(group, "")
    assert spark.read.parquet(str(tmp_path / "nights")).count() == 100
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    listing = min(tracker.getJobIdsForGroup(group))
    tasks = [tracker.getStageInfo(stage).numTasks for stage in tracker.getJobInfo(listing).stageIds]
    assert len(tasks) == 1 and 1 < tasks[0] <= 32


def test_detectors_get_each_training_row_once_and_score_in_one_move(spark, monkeypatch):
    feats = spark.range(400).select(F.format_string("M%03d", "id").alias("meter_id"), F.lit("D1").alias("dt_id"),
                                    F.lit(date(2026, 3, 1)).alias("date"),
                                    *[(F.col("id") * (k + 1) % 17).cast("double").alias(c) for k, c in enumerate(anomaly.FEATURES)])
    sent, spread = [], anomaly.spread_groups
    monkeypatch.setattr(anomaly, "spread_groups", lambda df, *keys, **k: sent.append(df) or spread(df, *keys, **k))
    fitted = anomaly.fit_detectors(feats, trees=20, subsample=64).collect()
    assert len(fitted) == 1 and 0 < sent[0].count() <= 400
    models = spark.createDataFrame(fitted, anomaly.MODEL_SCHEMA)
    scored = anomaly.score_meters(feats, models)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_group_bucket") == 2 and scored.count() == 400


def test_late_arrivals_do_not_count_keys_in_the_scan(rows):
    late = late_arrivals_by_date(rows)
    plan = late._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan.split("HashAggregate")[-1]
    assert sorted(tuple(r)[1:] for r in late.collect()) == [(72, 0, 1, 0, 3), (73, 1, 3, 1, 3)]


def test_hourly_features_do_not_sort_the_readings_in_the_scan(spark, rows, tmp_path):
    rows.write.parquet(str(tmp_path / "readings.parquet"))
    spark.createDataFrame([("D1", 90.0)], "dt_id string, capacity_kW double").write.parquet(str(tmp_path / "dt_master.parquet"))
    hourly = common.hourly_features(spark, str(tmp_path))
    plan = hourly._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan.split("SortAggregate")[-1]
    assert hourly.count() == 48


def test_a_night_reports_what_it_changed_without_moving_readings_again(spark, rows, tmp_path, monkeypatch):
    tables, reports = TableSet(str(tmp_path)), []
    feed_jobs.ingest_batch(rows.filter("meter_id != 'M3'"), tables)
    later = rows.filter("meter_id = 'M3' or timestamp = '2026-03-02'").withColumn("received_at", F.col("received_at") + F.expr("interval 9 days"))
    write = TableSet.write
    monkeypatch.setattr(TableSet, "write", lambda self, df, table, *a, **k: (
        reports.append(df) if table == nightly.CHANGES else None) or write(self, df, table, *a, **k))
    nightly.store_delivery(spark, tables, later.withColumn("kW", F.col("kW") + 1), date(2026, 3, 12), "stored")
    assert "meter_id" not in "".join(line for line in reports[0]._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange" in line)
    found = {r["reading_date"].day: r.asDict() for r in tables.read(spark, nightly.CHANGES).collect()}
    assert [found[1][c] for c in ("delivered_rows", "new_readings", "corrected_readings")] == [24, 24, 0]
    assert [found[2][c] for c in ("delivered_rows", "new_readings", "corrected_readings")] == [26, 24, 2]
    day = sum(range(96, 192, 4))
    assert found[2]["kwh_before"] == 0.25 * 2 * day and found[2]["kwh_after"] == 0.25 * (3 * day + 24 + 2)
    assert set(tables.read(spark, tables.readings).columns) == {f.name for f in READINGS.fields} | {"date"}


def test_stored_readings_are_not_merged_into_few_tasks(spark, rows, tmp_path, monkeypatch):
    tables, written = TableSet(str(tmp_path)), []
    publish = TableSet.publish
    monkeypatch.setattr(TableSet, "publish", lambda self, df, *a, **k: written.append(df) or publish(self, df, *a, **k))
    feed_jobs.ingest_batch(rows, tables)
    assert "REPARTITION_BY_NUM" in written[0]._jdf.queryExecution().executedPlan().toString()
