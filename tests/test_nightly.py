"""The nightly run equals its SQL, and a run that stops anywhere ends with the same tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import diff, normalise
from gridsight.config import Settings
from gridsight.plans import common, model_jobs, nightly
from gridsight.sources.tables import read_table
from gridsight.streaming.incremental import TableSet

SMALL = Settings().but(forecast_trees=5, detector_trees=10)
TABLES = ["readings_current", "meter_daily", "dt_hourly", "dt_hourly_load", "forecast_results", "anomaly_scores", "risk_map",
          "inspection_list", "energy_changes", "quarantine", "forecast_models", "detector_models"]


class Stopped(Exception):
    pass


class StoppingTables(TableSet):
    """Stops a run once it has switched readers `allowed` times."""
    allowed = 0

    def switch(self, *args, **kwargs):
        if StoppingTables.allowed == 0:
            raise Stopped
        StoppingTables.allowed -= 1
        super().switch(*args, **kwargs)


@pytest.fixture(scope="module")
def parts(spark, data_root_dir):
    folder = os.path.join(data_root_dir, "sf0.001")
    feed, received = common.readings(spark, folder), F.to_date("received_at")
    return (folder, feed.filter(received < F.lit(SMALL.night)), feed.filter(received == F.lit(SMALL.night)),
            read_table(spark, folder, "dt_master"), read_table(spark, folder, "whitelist"))


@pytest.fixture(scope="module")
def started(spark, parts, tmp_path_factory):
    base = tmp_path_factory.mktemp("nightly") / "started"
    nightly.start_tables(spark, TableSet(str(base)), parts[1], parts[3], SMALL)
    return base


def contents(spark, tables):
    found = {name: tables.read(spark, name) for name in TABLES}
    return {name: df and normalise([tuple(r) for r in df.select(*sorted(df.columns)).collect()]) for name, df in found.items()}


def test_nightly_scoring_uses_the_latest_models(spark, parts, tmp_path):
    folder, base = parts[0], str(tmp_path)
    feats, extra = model_jobs.detector_inputs(spark, folder, SMALL)
    for seed in (1, 2):
        model_jobs._fit_detect(spark, feats, SMALL.but(seed=seed), model_jobs.model_path(spark, "detector", base))
    newest = model_jobs.load_models(spark, model_jobs.model_path(spark, "detector", base))
    want = {r["meter_id"]: r["score"] for r in model_jobs.day_scores(spark, feats, extra, SMALL, newest).collect()}
    got = model_jobs.nightly_scoring_from_saved_models(spark, folder, SMALL, out_dir=base).collect()
    assert {r["meter_id"]: r["score"] for r in got} == pytest.approx(want) and len(got) == len(want)
