"""Desk operations: crew roster edits, inspection dispatch, audit log, field verdicts.

The desk's actions are tables, not process state: a roster edit publishes a new
roster snapshot, every action appends an audit row, and verdicts and
whitelist entries are append-only tables that the scoring jobs read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsight.operators.groups import in_ranges

AUDIT_COLUMNS = ["time", "action", "meter_id", "user", "reason", "is_fraud"]


def latest_roster_changes(changes: DataFrame) -> DataFrame:
    """The last upsert or remove per zone, in change_id order (other actions do nothing)."""
    valid = changes.filter(F.col("action").isin("upsert", "remove"))
    last = (valid.groupBy("zone")
            .agg(F.max_by(F.struct("action", "lineman_name", "phone_number"), F.col("change_id"))
                 .alias("c")))
    return last.select("zone", "c.action", "c.lineman_name", "c.phone_number")


def apply_roster_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """The roster after applying the changes in order.

    Applying edits one by one leaves, for each zone touched, exactly the result
    of its last edit: one row after an upsert, none after a remove.  Zones not
    touched keep their rows as they are, duplicates included.  Matching is
    exact (case and white space count).
    """
    last = latest_roster_changes(changes)
    kept = roster.join(last.select("zone"), "zone", "left_anti")
    added = last.filter(F.col("action") == "upsert").select("zone", "lineman_name",
                                                            "phone_number")
    return kept.select("zone", "lineman_name", "phone_number").unionByName(added)


def roster_history(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Every crew entry with the time it was in force: from `valid_from` until before `valid_to`.

    An entry ends with the earliest later edit of its zone.  Entries of the first
    roster have no `valid_from`, entries still in force no `valid_to`.
    """
    edits = changes.filter(F.col("action").isin("upsert", "remove"))
    first = edits.groupBy("zone").agg(F.min("changed_at").alias("valid_to"))
    entry = ["zone", "lineman_name", "phone_number"]
    start = roster.join(first, "zone", "left").select(
        *entry, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to",
        F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("string").alias("changed_by"))
    later = Window.partitionBy("zone").orderBy("change_id").rowsBetween(1, Window.unboundedFollowing)
    added = (edits.withColumn("valid_to", F.min("changed_at").over(later)).filter("action = 'upsert'")
             .select(*entry, F.col("changed_at").alias("valid_from"), "valid_to", "change_id", "changed_by"))
    return start.unionByName(added.filter("valid_to is null or valid_to > valid_from"))


def inspection_hit_rate(requests: DataFrame, meter_master: DataFrame, feedback: DataFrame,
                        unknown_zone: str = "Unknown") -> DataFrame:
    """Per zone: inspections requested, answered by a verdict, and confirmed as theft.

    Requests and verdicts of a meter are put in time order together; a window from
    each request on sees its verdicts, so they are not joined pair by pair.  The
    latest verdict counts.
    """
    actions = requests.select("meter_id", F.col("requested_at").alias("at"), F.lit(None).alias("verdict")).unionByName(
        feedback.select("meter_id", F.col("submitted_at").alias("at"),
                        F.struct("submitted_at", "feedback_id", "is_fraud").alias("verdict")))
    onwards = Window.partitionBy("meter_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    answered = (actions.withColumn("first", F.min("verdict.submitted_at").over(onwards))
                .withColumn("last", F.max("verdict").over(onwards)).filter("verdict is null"))
    zones = meter_master.select("meter_id", "zone").dropDuplicates(["meter_id"])
    hours = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("first")) / F.lit(3.6e9)
    counts = (answered.join(zones, "meter_id", "left")
              .groupBy(F.coalesce("zone", F.lit(unknown_zone)).alias("zone"))
              .agg(F.count(F.lit(1)).alias("requests"), F.count("last").alias("answered"),
                   F.count_if("last.is_fraud").alias("confirmed"), F.avg(hours).alias("mean_hours")))
    return counts.select("zone", "requests", "answered", "confirmed",
                         (F.try_divide("confirmed", "answered") * 100).alias("hit_pct"), "mean_hours")


def roster_change_events(changes: DataFrame) -> DataFrame:
    """Audit rows for roster edits: LINEMAN_ADDED / LINEMAN_REMOVED."""
    rows = changes.filter(F.col("action").isin("upsert", "remove"))
    action = F.when(F.col("action") == "upsert", "LINEMAN_ADDED").otherwise("LINEMAN_REMOVED")
    reason = F.when(F.col("action") == "upsert",
                    F.concat(F.lit("Added "), F.col("lineman_name"), F.lit(" to "), F.col("zone"))
                    ).otherwise(F.concat(F.lit("Removed lineman from "), F.col("zone")))
    return rows.select(F.col("changed_at").alias("time"), action.alias("action"),
                       F.lit("GLOBAL").alias("meter_id"), F.col("changed_by").alias("user"),
                       reason.alias("reason"), F.lit(None).cast("boolean").alias("is_fraud"))


def crew_by_zone(roster: DataFrame) -> DataFrame:
    """One crew per zone: the smallest lineman name, then phone number."""
    return (roster.groupBy("zone")
            .agg(F.min(F.struct("lineman_name", "phone_number")).alias("c"))
            .select("zone", "c.lineman_name", "c.phone_number"))


def dispatch(requests: DataFrame, meter_master: DataFrame, roster: DataFrame,
             unknown_zone: str = "Unknown", default_name: str = "Dispatch Team",
             default_phone: str = "+91-0000000000", normalize: bool = False) -> DataFrame:
    """For each inspection request: the meter's zone, the crew there and the SMS text.

    Zones match exactly unless `normalize`, which compares them case-folded with
    white space and '_' treated alike.
    """
    zones = meter_master.select("meter_id", "zone").dropDuplicates(["meter_id"])
    rows = (requests.join(zones, "meter_id", "left")
            .withColumn("zone", F.coalesce(F.col("zone"), F.lit(unknown_zone))))
    crews = crew_by_zone(roster)
    if normalize:
        norm = lambda c: F.lower(F.regexp_replace(F.trim(c), r"[\s_]+", " "))
        crews = (crews.withColumn("_z", norm(F.col("zone"))).groupBy("_z")
                 .agg(F.min(F.struct("lineman_name", "phone_number")).alias("c"))
                 .select("_z", "c.lineman_name", "c.phone_number"))
        rows = rows.withColumn("_z", norm(F.col("zone"))).join(crews, "_z", "left").drop("_z")
    else:
        rows = rows.join(crews, "zone", "left")
    name = F.coalesce(F.col("lineman_name"), F.lit(default_name))
    phone = F.coalesce(F.col("phone_number"), F.lit(default_phone))
    return rows.select(
        "request_id", "requested_at", "meter_id", "zone", name.alias("lineman_name"),
        phone.alias("phone_number"),
        F.format_string("Dispatched to %s (%s)", name, phone).alias("message"))


def dispatch_on_duty(requests: DataFrame, meter_master: DataFrame, history: DataFrame, unknown_zone: str = "Unknown",
                     default_name: str = "Dispatch Team", default_phone: str = "+91-0000000000") -> DataFrame:
    """Like `dispatch`, but with the crew that `history` names for the time of each request."""
    zones = meter_master.select("meter_id", "zone").dropDuplicates(["meter_id"])
    rows = requests.join(zones, "meter_id", "left").withColumn("zone", F.coalesce("zone", F.lit(unknown_zone)))
    duty = history.select(F.col("zone").alias("_zone"), "lineman_name", "phone_number", "valid_from", "valid_to")
    on_duty = ((F.col("zone") == F.col("_zone")) & F.coalesce(F.col("valid_from") <= F.col("requested_at"), F.lit(True))
               & F.coalesce(F.col("requested_at") < F.col("valid_to"), F.lit(True)))
    crews = (rows.join(duty, on_duty).groupBy("request_id")
             .agg(F.min(F.struct("lineman_name", "phone_number")).alias("crew")))
    name = F.coalesce("crew.lineman_name", F.lit(default_name))
    phone = F.coalesce("crew.phone_number", F.lit(default_phone))
    return rows.join(crews, "request_id", "left").select(
        "request_id", "requested_at", "requested_by", "meter_id", "zone", name.alias("lineman_name"),
        phone.alias("phone_number"), F.format_string("Dispatched to %s (%s)", name, phone).alias("message"))


def upload_events(readings: DataFrame) -> DataFrame:
    """CSV_UPLOADED for each delivered file, at the time its first reading arrived."""
    files = readings.groupBy("source_file").agg(F.min("received_at").alias("time"))
    return files.select("time", F.lit("CSV_UPLOADED").alias("action"), F.lit("GLOBAL").alias("meter_id"),
                        F.lit("feed").alias("user"), F.col("source_file").alias("reason"),
                        F.lit(None).cast("boolean").alias("is_fraud"))


def retrain_events(feedback: DataFrame) -> DataFrame:
    """MODEL_RETRAINED at the time of the latest verdict, if there is any."""
    latest = feedback.agg(F.max("submitted_at").alias("time")).filter("time is not null")
    return latest.select("time", F.lit("MODEL_RETRAINED").alias("action"), F.lit("GLOBAL").alias("meter_id"),
                         F.lit("Data_Scientist").alias("user"), F.lit(None).cast("string").alias("reason"),
                         F.lit(None).cast("boolean").alias("is_fraud"))


def numbered_copies(events: DataFrame) -> DataFrame:
    """Add `copy`, which tells equal entries apart: 1, 2, ... among those with the same columns."""
    same = Window.partitionBy(*AUDIT_COLUMNS).orderBy(F.lit(1))
    return events.select(*AUDIT_COLUMNS, F.row_number().over(same).alias("copy"))


def dispatch_events(dispatched: DataFrame) -> DataFrame:
    """One SMS_SENT audit row per dispatched request."""
    return dispatched.select(
        F.col("requested_at").alias("time"), F.lit("SMS_SENT").alias("action"), "meter_id",
        F.col("requested_by").alias("user"), F.col("message").alias("reason"),
        F.lit(None).cast("boolean").alias("is_fraud"))


def feedback_events(feedback: DataFrame) -> DataFrame:
    return feedback.select(F.col("submitted_at").alias("time"),
                           F.lit("FEEDBACK_SUBMITTED").alias("action"), "meter_id",
                           F.col("submitted_by").alias("user"), "reason", "is_fraud")


def whitelist_events(whitelist: DataFrame) -> DataFrame:
    return whitelist.select(F.col("added_at").alias("time"),
                            F.lit("WHITELIST_ADDED").alias("action"), "meter_id",
                            F.col("added_by").alias("user"), "reason",
                            F.lit(None).cast("boolean").alias("is_fraud"))


def threshold_events(thresholds: DataFrame) -> DataFrame:
    return thresholds.select(F.col("set_at").alias("time"),
                             F.lit("THRESHOLDS_UPDATED").alias("action"),
                             F.lit("GLOBAL").alias("meter_id"), F.col("set_by").alias("user"),
                             F.lit(None).cast("string").alias("reason"),
                             F.lit(None).cast("boolean").alias("is_fraud"))


def global_position(df: DataFrame, order_col: str, *ties: Column, name: str = "position") -> DataFrame:
    """1-based position by `order_col` descending, then `ties`, computed without
    moving the table into one task.

    Rows are numbered within ranges of that order, after the rows of the ranges before
    (see `in_ranges`).  `order_col` and `ties` must identify a row.
    """
    order = [F.desc(order_col), *ties]
    rows = in_ranges(df, *order)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return rows.join(offsets, "_range").withColumn(name, position.cast("long")).drop("_range", "_before")


def audit_trail(audit: DataFrame) -> DataFrame:
    """The audit log newest first, with its position (ties by event_id, newest first)."""
    ranked = global_position(audit, "time", F.desc("event_id"))
    return ranked.select("position", "event_id", "time", "action", "meter_id", "user",
                         "reason", "is_fraud")


def feedback_labels(meters: DataFrame, feedback: DataFrame, theft_prefix: str = "H8") -> DataFrame:
    """Label per meter: the latest field verdict overrides the id-prefix label.

    The latest verdict has the largest submitted_at, ties to the largest
    feedback_id.  Verdicts for meters not in `meters` are ignored.
    """
    verdicts = (feedback.groupBy("meter_id")
                .agg(F.max_by("is_fraud", F.struct("submitted_at", "feedback_id"))
                     .alias("last_verdict"),
                     F.count(F.lit(1)).alias("verdicts")))
    prefix = F.col("meter_id").startswith(theft_prefix).cast("int")
    return (meters.join(verdicts, "meter_id", "left")
            .select("meter_id", prefix.alias("prefix_label"), "last_verdict",
                    F.coalesce(F.col("verdicts"), F.lit(0)).cast("long").alias("verdicts"),
                    F.coalesce(F.col("last_verdict").cast("int"), prefix).alias("label")))


def thresholds_by_date(dates: DataFrame, thresholds: DataFrame, default_lie: float = 1.5,
                       default_night: float = 0.6) -> DataFrame:
    """The rule thresholds in force on each date: the latest setting before the next midnight.

    An as-of lookup written as a union and a running `last` over time; the
    union holds one row per date and per setting, so it is bounded by the
    calendar, not by the readings.
    """
    day_end = (F.col("date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    marks = dates.select("date", day_end.alias("_t"), F.lit(0).alias("_kind"),
                         F.lit(None).cast("double").alias("unit_lie_ratio_threshold"),
                         F.lit(None).cast("double").alias("night_ratio_threshold"))
    sets = thresholds.select(F.lit(None).cast("date").alias("date"), F.col("set_at").alias("_t"),
                             F.lit(1).alias("_kind"), "unit_lie_ratio_threshold",
                             "night_ratio_threshold")
    w = Window.orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = marks.unionByName(sets).select(
        "date", "_kind",
        F.last(F.when(F.col("_kind") == 1,
                      F.struct("unit_lie_ratio_threshold", "night_ratio_threshold")),
               ignorenulls=True).over(w).alias("_s"),
        F.last(F.when(F.col("_kind") == 1, F.lit(1)), ignorenulls=True).over(w).alias("_seen"))
    return merged.filter(F.col("_kind") == 0).select(
        "date",
        F.when(F.col("_seen").isNull(), F.lit(default_lie))
        .otherwise(F.col("_s.unit_lie_ratio_threshold")).alias("unit_lie_ratio_threshold"),
        F.when(F.col("_seen").isNull(), F.lit(default_night))
        .otherwise(F.col("_s.night_ratio_threshold")).alias("night_ratio_threshold"))
