"""Jobs on the raw reading feed: ingest, feed health and master-data checks."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import readings as RD
from gridsight.plans.common import readings
from gridsight.schemas import READINGS
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import append_new, materialize
from gridsight.sources.tables import read_table
from gridsight.streaming.incremental import TableSet, first_readings, merge_readings

INGESTED_COLUMNS = [f.name for f in READINGS.fields] + ["date"]


def ingest_batch(raw: DataFrame, tables: TableSet) -> list:
    """Validate one delivery, quarantine bad rows, merge the others into the current readings by date.

    Stored readings stay unless the delivery has a later version.  Running it
    again on the same files changes neither table.  Returns the delivery's dates.
    """
    valid, bad = RD.split_valid(raw)
    append_new(bad, tables.quarantine, bad.columns)
    if not tables.dates(raw.sparkSession, tables.readings):
        return first_readings(valid, tables)
    current = RD.current_readings(valid).withColumn("date", F.to_date("timestamp"))
    return merge_readings(materialize(current.select(*INGESTED_COLUMNS), "delivery"), tables)


def feed_tables(spark: SparkSession, data_dir: str, purpose: str, out_dir: str | None = None) -> TableSet:
    """The tables in `out_dir`, or else those kept for the feed in `data_dir`, apart from any other feed's."""
    feed = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return TableSet(out_dir or f"{warehouse_dir(spark)}/{purpose}/{feed}")


def ingest_readings(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """Load readings with the declared schema into a date-partitioned current table.

    Deliveries from several folders are merged where they name the same `out_dir`.
    """
    tables = feed_tables(spark, data_dir, "ingested", out_dir)
    dates = ingest_batch(readings(spark, data_dir), tables)
    return tables.read(spark, tables.readings, dates).select(*INGESTED_COLUMNS)


def late_arrivals_by_date(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per reading date: late rows, worst lateness, re-sent rows and meters."""
    return RD.late_arrivals_by_date(readings(spark, data_dir))


def refresh_dates_per_file(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The reading dates each delivered file touches."""
    return RD.refresh_dates_per_file(readings(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Meters and transformers used by readings but missing from the masters."""
    return RD.orphan_references(readings(spark, data_dir).select("meter_id", "dt_id", "timestamp"),
                                read_table(spark, data_dir, "meter_master"),
                                read_table(spark, data_dir, "dt_master"))


def readings_profile(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One-row data profile of the readings."""
    return RD.readings_profile(readings(spark, data_dir), read_table(spark, data_dir, "dt_master"),
                               s.theft_prefix)
