"""Declared schemas of every table the jobs read; nothing is inferred."""

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


READINGS = _schema(
    ("meter_id", S), ("dt_id", S), ("feeder_id", S), ("zone", S), ("timestamp", TS),
    ("kW", D), ("voltage", D), ("tamper_type", S), ("sanctioned_load", D), ("tariff_type", S),
    ("billed_monthly_units", D), ("temp", D), ("is_holiday", I), ("lat", D), ("long", D),
    ("received_at", TS), ("source_file", S),
)

METER_MASTER = _schema(
    ("meter_id", S), ("dt_id", S), ("feeder_id", S), ("zone", S), ("sanctioned_load", D),
    ("tariff_type", S), ("lat", D), ("long", D),
)

DT_MASTER = _schema(
    ("dt_id", S), ("zone", S), ("lat", D), ("long", D), ("feeder_id", S), ("capacity_kW", D),
)

ROSTER = _schema(("zone", S), ("lineman_name", S), ("phone_number", S))

ROSTER_CHANGES = _schema(
    ("change_id", L), ("changed_at", TS), ("action", S), ("zone", S), ("lineman_name", S),
    ("phone_number", S), ("changed_by", S),
)

THRESHOLDS = _schema(
    ("set_at", TS), ("night_ratio_threshold", D), ("unit_lie_ratio_threshold", D), ("set_by", S),
)

FEEDBACK = _schema(
    ("feedback_id", L), ("submitted_at", TS), ("meter_id", S), ("is_fraud", B), ("reason", S),
    ("submitted_by", S),
)

WHITELIST = _schema(("meter_id", S), ("reason", S), ("added_at", TS), ("added_by", S))

AUDIT_LOG = _schema(
    ("event_id", L), ("time", TS), ("action", S), ("meter_id", S), ("user", S), ("reason", S),
    ("is_fraud", B),
)

DISPATCH_REQUESTS = _schema(
    ("request_id", L), ("requested_at", TS), ("meter_id", S), ("requested_by", S),
)

# Hourly check-meter energy of a transformer, one row per outgoing circuit and delivery.
DT_ENERGY = _schema(
    ("energy_id", L), ("dt_id", S), ("circuit", L), ("hour_start", TS), ("kwh", D), ("received_at", TS),
)

TABLES = {
    "readings": READINGS,
    "meter_master": METER_MASTER,
    "dt_master": DT_MASTER,
    "roster": ROSTER,
    "roster_changes": ROSTER_CHANGES,
    "thresholds": THRESHOLDS,
    "feedback": FEEDBACK,
    "whitelist": WHITELIST,
    "audit_log": AUDIT_LOG,
    "dispatch_requests": DISPATCH_REQUESTS,
    "dt_energy": DT_ENERGY,
}

# Derived tables.
METER_DAILY = _schema(
    ("meter_id", S), ("dt_id", S), ("zone", S), ("date", T.DateType()), ("tariff_type", S),
    ("sanctioned_load", D), ("real_units_day", D), ("billed_units_day", D),
    ("unit_lie_ratio", D), ("night_ratio", D), ("max_kw", D), ("load_factor", D),
    ("tamper_spikes", L), ("zero_hours", L), ("voltage_drops", L), ("peer_zscore", D),
    ("is_fraud_groundtruth", I),
)

DT_HOURLY_COLUMNS = [
    "dt_id", "zone", "hour", "timestamp_hour", "mw", "capacity", "mw_lag1", "mw_lag24",
    "mw_lag168", "rolling_mean_7d", "rolling_std_7d", "day_of_week", "is_weekend",
    "is_holiday", "temp", "temp_squared",
]
