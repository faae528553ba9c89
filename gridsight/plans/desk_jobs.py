"""Jobs of the inspection desk: dispatch, roster edits, audit log and rule thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsight.config import DEFAULT, Settings
from gridsight.operators import operations as O
from gridsight.operators import risk as R
from gridsight.plans.common import daily_features
from gridsight.plans.model_jobs import retrain_with_feedback
from gridsight.session import warehouse_dir
from gridsight.sources.sinks import append_new, append_table, materialize, read_or_none, write_snapshot
from gridsight.sources.tables import read_roster, read_table


def log_actions(events: DataFrame, base: str) -> None:
    """Append the entries that the audit log below `base` does not hold yet."""
    append_new(events.select(*O.AUDIT_COLUMNS), f"{base}/audit_log", O.AUDIT_COLUMNS)


def dispatch_inspection_sms(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                            out_dir: str | None = None, publish: bool = True) -> DataFrame:
    """Crew and SMS text for every inspection request.

    When `publish` is set, the messages go to the outbox table and one
    SMS_SENT entry per request is appended to the audit log.
    """
    sent = O.dispatch(read_table(spark, data_dir, "dispatch_requests"),
                      read_table(spark, data_dir, "meter_master"),
                      read_roster(spark, data_dir), s.unknown_zone, s.default_crew_name,
                      s.default_crew_phone)
    if publish:
        base = out_dir or warehouse_dir(spark)
        requests = read_table(spark, data_dir, "dispatch_requests").select(
            "request_id", "requested_by")
        append_new(sent, f"{base}/sms_outbox", ["request_id"])
        log_actions(O.dispatch_events(sent.join(requests, "request_id")), base)
    return sent


def apply_roster_changes(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                         out_dir: str | None = None, publish: bool = True) -> DataFrame:
    """The roster after the requested edits; published as a new snapshot when asked."""
    changes = read_table(spark, data_dir, "roster_changes")
    roster = O.apply_roster_changes(read_roster(spark, data_dir), changes)
    if publish:
        base = out_dir or warehouse_dir(spark)
        path = write_snapshot(roster, f"{base}/roster")
        log_actions(O.roster_change_events(changes), base)
        return spark.read.parquet(path)
    return roster


def roster_history(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Who was on duty when: every crew entry with the time it was in force."""
    return O.roster_history(read_roster(spark, data_dir), read_table(spark, data_dir, "roster_changes"))


def inspection_hit_rate(spark: SparkSession, data_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """How many inspections of a zone were answered, how fast, and how many found theft."""
    t = lambda name: read_table(spark, data_dir, name)
    return O.inspection_hit_rate(t("dispatch_requests"), t("meter_master"), t("feedback"), s.unknown_zone)


def audit_trail(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                desk_dir: str | None = None) -> DataFrame:
    """The audit log newest first, with its position; `desk_dir` adds the entries logged there."""
    log = read_table(spark, data_dir, "audit_log")
    if desk_dir:
        log = log.unionByName(spark.read.parquet(f"{desk_dir}/audit_log").select(*log.columns))
    return O.audit_trail(log)


def derive_audit_events(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                        out_dir: str | None = None, publish: bool = True) -> DataFrame:
    """Audit entries for every recorded desk action; appended to the log unless it has them."""
    t = lambda name: read_table(spark, data_dir, name)
    sent = O.dispatch(t("dispatch_requests"), t("meter_master"), read_roster(spark, data_dir),
                      s.unknown_zone, s.default_crew_name, s.default_crew_phone)
    events = _action_events(spark, data_dir, sent.join(
        t("dispatch_requests").select("request_id", "requested_by"), "request_id"))
    if publish:
        log_actions(events.drop("source"), out_dir or warehouse_dir(spark))
    return events


def _action_events(spark: SparkSession, data_dir: str, sent: DataFrame) -> DataFrame:
    """An audit entry per dispatched request, verdict, exemption, roster edit and threshold change."""
    t = lambda name: read_table(spark, data_dir, name)
    sms = O.dispatch_events(sent)
    parts = [("dispatch_requests", sms), ("feedback", O.feedback_events(t("feedback"))),
             ("whitelist", O.whitelist_events(t("whitelist"))),
             ("roster_changes", O.roster_change_events(t("roster_changes"))),
             ("thresholds", O.threshold_events(t("thresholds")))]
    events = None
    for source, rows in parts:
        rows = rows.select(F.lit(source).alias("source"), *O.AUDIT_COLUMNS)
        events = rows if events is None else events.unionByName(rows)
    return events


def run_inspection_desk(spark: SparkSession, data_dir: str, s: Settings = DEFAULT,
                        out_dir: str | None = None) -> DataFrame:
    """Carry out all recorded desk actions and log each once; returns the audit log afterwards.

    Requests go to the crew on duty at their time.  The messages, the roster now in
    force, verdicts, exemptions, thresholds and the cut-off chosen by retraining are
    written below `desk/`, with the log entries, which `audit_trail` reads when given
    that folder.  Running it again adds nothing.
    """
    base = f"{out_dir or warehouse_dir(spark)}/desk"
    t = lambda name: read_table(spark, data_dir, name)
    history = roster_history(spark, data_dir, s)
    sent = materialize(O.dispatch_on_duty(t("dispatch_requests"), t("meter_master"), history, s.unknown_zone,
                                          s.default_crew_name, s.default_crew_phone), "sms")
    append_new(sent, f"{base}/sms_outbox", ["request_id"])
    write_snapshot(history.filter("valid_to is null").select("zone", "lineman_name", "phone_number"), f"{base}/roster")
    for name in ("feedback", "whitelist", "thresholds"):
        append_new(t(name), f"{base}/{name}", t(name).columns)
    write_snapshot(retrain_with_feedback(spark, data_dir, s), f"{base}/detector_cutoff")

    events = (_action_events(spark, data_dir, sent).drop("source").unionByName(O.upload_events(t("readings")))
              .unionByName(O.retrain_events(t("feedback"))))
    events = materialize(O.numbered_copies(events), "events")
    key = [*O.AUDIT_COLUMNS, "copy"]
    path = f"{base}/audit_log"
    stored = read_or_none(spark, path)
    new, known = events, t("audit_log").select("event_id")
    if stored is not None:
        new = _matching(events, stored, key, "left_anti")
        known = known.unionByName(stored.select("event_id"))
    highest = known.agg(F.coalesce(F.max("event_id"), F.lit(0))).first()[0]
    numbered = O.global_position(new, "time", *[F.asc(c) for c in key[1:]])
    append_table(numbered.select((F.col("position") + F.lit(highest)).alias("event_id"), *key), path)
    logged = _matching(spark.read.parquet(path), events, key, "left_semi")
    return t("audit_log").unionByName(logged.drop("copy"))


def _matching(rows: DataFrame, others: DataFrame, key: list[str], how: str) -> DataFrame:
    """Rows with (`left_semi`) or without (`left_anti`) an equal key among `others`; nulls are equal."""
    others = others.select(*[F.col(c).alias(f"_{c}") for c in key])
    return rows.join(others, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], how)


def reflag_with_thresholds(spark: SparkSession, data_dir: str,
                           s: Settings = DEFAULT) -> DataFrame:
    """Re-apply the billing and night rules with the thresholds in force each day."""
    daily = daily_features(spark, data_dir, s)
    per_date = O.thresholds_by_date(daily.select("date").distinct(),
                                    read_table(spark, data_dir, "thresholds"),
                                    s.unit_lie_threshold, s.night_ratio_threshold)
    rows = daily.join(per_date, "date", "left")
    lie, night = F.col("unit_lie_ratio_threshold"), F.col("night_ratio_threshold")
    rows = R.with_rule_flag(rows, lie)
    rows = R.with_rule_flag(rows, night, name="night_flag", col="night_ratio")
    rows = R.with_reason(rows, lie, night)
    return rows.select("meter_id", "dt_id", "date", "unit_lie_ratio_threshold",
                       "night_ratio_threshold", "rule_flag", "night_flag", "reason")
