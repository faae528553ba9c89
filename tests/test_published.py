"""Published tables: readers see whole revisions only, and repeated work takes no storage."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from compare import close, normalise
from gridsight.plans import common, feed_jobs, meter_reports, transformer_reports
from gridsight.sources.published import PublishedTables
from gridsight.sources.tables import read_table
from gridsight.streaming.incremental import TableSet

D1, D2, D3 = date(2026, 3, 1), date(2026, 3, 2), date(2026, 3, 3)


def frame(spark, *rows):
    return spark.createDataFrame(rows, "date date, x long")


def seen(df):
    return sorted((r["date"], r["x"]) for r in df.collect())


def test_a_version_is_unseen_until_the_switch(spark, tmp_path):
    tables = PublishedTables(str(tmp_path))
    assert tables.read(spark, "a") is None
    tables.publish(frame(spark, (D1, 1), (D2, 2)), "a")
    reader = tables.read(spark, "a")
    written = tables.write(frame(spark, (D2, 20), (D3, 30)), "a")
    assert seen(tables.read(spark, "a")) == [(D1, 1), (D2, 2)] and seen(written.rows) == [(D2, 20), (D3, 30)]
    other = tables.write(spark.createDataFrame([(7,)], "x long"), "models", note="fitted on a")
    tables.switch(spark, written, other, done="step 1")
    assert seen(tables.read(spark, "a")) == [(D1, 1), (D2, 20), (D3, 30)]
    assert seen(reader) == [(D1, 1), (D2, 2)]
    assert tables.read(spark, "models").collect()[0]["x"] == 7
    assert tables.is_done(spark, "step 1") and not tables.is_done(spark, "step 2")
    assert len(tables.superseded(spark)) == 0
    tables.publish(frame(spark, (D1, 5)), "a", dates=[D1, D2])
    assert seen(tables.read(spark, "a")) == [(D1, 5), (D3, 30)]
    assert len(tables.superseded(spark)) == 1


def test_an_unfinished_revision_counts_for_nothing(spark, tmp_path):
    tables = PublishedTables(str(tmp_path))
    tables.publish(frame(spark, (D1, 1)), "a")
    os.makedirs(tmp_path / "manifest" / "revision=0000000002")
    assert seen(tables.read(spark, "a")) == [(D1, 1)]
    tables.publish(frame(spark, (D1, 2)), "a")
    assert seen(tables.read(spark, "a")) == [(D1, 2)]


def test_jobs_that_publish_at_the_same_time_keep_each_others_tables(spark, tmp_path):
    tables, names = PublishedTables(str(tmp_path)), ["a", "b", "c", "d"]
    written = [tables.write(frame(spark, (D1, k)), name) for k, name in enumerate(names)]
    with ThreadPoolExecutor(len(names)) as pool:
        list(pool.map(lambda w: tables.switch(spark, w), written))
    assert [seen(tables.read(spark, name)) for name in names] == [[(D1, k)] for k in range(len(names))]


def test_repeating_a_delivery_takes_no_storage(spark, tmp_path, sf001):
    tables = TableSet(str(tmp_path))
    rows = read_table(spark, sf001, "readings").limit(500)
    assert feed_jobs.ingest_batch(rows, tables) == feed_jobs.ingest_batch(rows, tables)
    assert tables.superseded(spark) == []


def test_reading_one_date_lists_only_its_folder(spark, tmp_path):
    tables = PublishedTables(str(tmp_path))
    tables.publish(frame(spark, (D1, 1), (D2, 2), (D3, 3)), "a")
    files = tables.read(spark, "a", [D2]).inputFiles()
    assert files and all("date=2026-03-02" in f for f in files)


def test_reports_on_published_readings_read_only_their_day(spark, tmp_path, data_root_dir):
    folder, tables, day = os.path.join(data_root_dir, "sf0.001"), TableSet(str(tmp_path)), date(2026, 3, 30)
    reports = [meter_reports.daily_loss_ranking, transformer_reports.dt_load_curve, transformer_reports.risk_snapshot]
    rows = lambda: [normalise([tuple(r) for r in report(spark, folder).collect()]) for report in reports]
    want = rows()
    feed_jobs.ingest_batch(common.readings(spark, folder), tables)
    spark.conf.set("gridsight.readings", tables.base)
    try:
        got = rows()
        scan = common.current(spark, folder, ["kW"], start=day)
        none = common.current(spark, folder, ["kW"], start=date(2030, 1, 1)).count()
    finally:
        spark.conf.unset("gridsight.readings")
    assert all(want) and all(close(a, b) for a, b in zip(got, want))
    assert {f.split("date=")[1][:10] for f in scan.inputFiles()} == {"2026-03-30"} and none == 0
    assert "Exchange" not in scan._jdf.queryExecution().executedPlan().toString()
