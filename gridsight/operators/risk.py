"""Risk: transformer overload bands, anomaly score bands, triage lists and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsight.functions.expressions import est_loss, reason_text
from gridsight.operators.quantiles import exact_percentiles

BANDS = ("Red", "Amber", "Green")


# --- meter rules ----------------------------------------------------------------

def with_rule_flag(daily: DataFrame, threshold=1.5, name: str = "rule_flag",
                   col: str = "unit_lie_ratio") -> DataFrame:
    """1 when the ratio exceeds the threshold (a column or number), else 0; NULL gives 0."""
    t = threshold if isinstance(threshold, F.Column) else F.lit(threshold)
    return daily.withColumn(name, F.coalesce((F.col(col) > t).cast("int"), F.lit(0)))


def with_loss(daily: DataFrame, rate: float = 8.0) -> DataFrame:
    """est_loss_day: max(0, real - billed) x rate, 2 decimals, 0 when unknown."""
    return daily.withColumn("est_loss_day", est_loss(rate=rate))


def with_reason(daily: DataFrame, lie=1.5, night=0.6) -> DataFrame:
    """reason: plain-language explanation of a meter-day (see `reason_text`)."""
    return daily.withColumn("reason", reason_text(lie, night))


def top_by_loss(df: DataFrame, limit: int | None = 50) -> DataFrame:
    """Largest est_loss_day first, ties by meter_id then dt_id; `limit=None` keeps all.

    A top-n is planned as a per-task bounded sort followed by a merge of n rows
    per task, so it never sorts the whole table.
    """
    ordered = df.orderBy(F.desc("est_loss_day"), F.asc("meter_id"), F.asc("dt_id"))
    return ordered.limit(limit) if limit is not None else ordered


def loss_ranking(daily_day: DataFrame, lie=1.5, night=0.6, rate=8.0,
                 limit: int | None = 50) -> DataFrame:
    """Which meters lose the most money on a day and why."""
    out = with_reason(with_loss(with_rule_flag(daily_day, lie), rate), lie, night)
    return top_by_loss(out, limit).select(
        "meter_id", "dt_id", "zone", "real_units_day", "billed_units_day", "unit_lie_ratio",
        "night_ratio", "tamper_spikes", "rule_flag", "est_loss_day", "reason")


# --- transformer overload bands ---------------------------------------------------

def capacity_band(pred="mw_pred", cap="capacity_mw", red=0.9, amber=0.7) -> F.Column:
    """Red above red x capacity, Amber above amber x capacity, else Green (strict).

    NULL when the prediction or the capacity is unknown.
    """
    p, c = F.col(pred), F.col(cap)
    return (F.when(p.isNull() | c.isNull(), F.lit(None).cast("string"))
            .when(p > F.lit(red) * c, "Red")
            .when(p > F.lit(amber) * c, "Amber")
            .otherwise("Green"))


def capacity_risk(hourly_day: DataFrame, pred_col: str = "rolling_mean_7d",
                  red=0.9, amber=0.7) -> DataFrame:
    """Band each transformer-hour from a forecast column against capacity (kW -> MW)."""
    out = (hourly_day.withColumn("mw_pred", F.col(pred_col))
           .withColumn("capacity_mw", F.col("capacity") / F.lit(1000.0)))
    return out.select("dt_id", "zone", "timestamp_hour", "hour", "mw_pred", "capacity_mw",
                      capacity_band(red=red, amber=amber).alias("risk_level"))


def dt_locations(dt_master: DataFrame) -> DataFrame:
    """One position per transformer: the master row with the largest capacity.

    Ties go to the smallest lat, then long, so the choice does not depend on
    file order.
    """
    best = (dt_master.groupBy("dt_id")
            .agg(F.max(F.struct(F.col("capacity_kW"), (-F.col("lat")).alias("nlat"),
                                (-F.col("long")).alias("nlong"))).alias("b")))
    return best.select("dt_id", (-F.col("b.nlat")).alias("lat"), (-F.col("b.nlong")).alias("long"))


def with_dt_location(df: DataFrame, dt_master: DataFrame) -> DataFrame:
    return df.join(dt_locations(dt_master), "dt_id", "left")


def risk_snapshot(bands: DataFrame, dt_master: DataFrame, hour: int = 18) -> DataFrame:
    """The risk map at one hour: band, position and forecast per transformer."""
    at = bands.filter(F.col("hour") == hour)
    return (with_dt_location(at, dt_master)
            .select("dt_id", "zone", "risk_level", "lat", "long", "mw_pred"))


def zone_forecast(bands: DataFrame, dt_master: DataFrame, zone: str) -> DataFrame:
    """All hours of the day for the transformers of one zone (exact match)."""
    rows = bands.filter(F.col("zone") == F.lit(zone))
    return (with_dt_location(rows, dt_master)
            .select("dt_id", "zone", "timestamp_hour", "hour", "mw_pred", "capacity_mw",
                    "risk_level", "lat", "long"))


def zone_risk(snapshot: DataFrame) -> DataFrame:
    """Per zone: transformers per band, their shares (1 decimal) and a map position.

    The position is that of the zone's transformer with the smallest id.
    """
    rows = snapshot.filter(F.col("risk_level").isNotNull())
    counts = rows.groupBy("zone").agg(
        F.count_if(F.col("risk_level") == "Red").alias("red_dts"),
        F.count_if(F.col("risk_level") == "Amber").alias("amber_dts"),
        F.count_if(F.col("risk_level") == "Green").alias("green_dts"),
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("dt_id", "lat", "long")).alias("_first"))
    pct = lambda c: F.round(F.col(c) / F.col("_n") * 100, 1)
    return counts.select(
        "zone", "red_dts", "amber_dts", "green_dts",
        pct("red_dts").alias("red_pct"), pct("amber_dts").alias("amber_pct"),
        pct("green_dts").alias("green_pct"),
        F.round("_first.lat", 6).alias("lat"), F.round("_first.long", 6).alias("long"))


def zone_severity(zones: DataFrame) -> DataFrame:
    """Worst band per zone: Red if any Red, else Amber if any Amber, else Green."""
    sev = (F.when(F.col("red_dts") > 0, "Red").when(F.col("amber_dts") > 0, "Amber")
           .otherwise("Green"))
    return zones.select("zone", sev.alias("severity"))


def inspection_route(zones: DataFrame, k: int = 5) -> DataFrame:
    """The k zones with the most Red transformers, ties by zone; a ranking, not a path."""
    top = zones.orderBy(F.desc("red_dts"), F.asc("zone")).limit(k)
    w = Window.orderBy(F.desc("red_dts"), F.asc("zone"))
    return top.select(F.row_number().over(w).cast("int").alias("stop"), "zone", "red_dts",
                      "lat", "long")


# --- anomaly score bands ------------------------------------------------------------

def score_cutoffs(scores: DataFrame, quantiles=(0.95, 0.99), by=("date",),
                  score: str = "score", exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Day-wide score percentiles, one row per group.

    Exact percentiles interpolate linearly between ranks (position q x (n - 1));
    they are found without holding a day's scores in one task (see
    `quantiles.exact_percentiles`).  `exact=False` uses Spark's approximate
    percentile, which returns one of the scores.  NULL and NaN scores are left out.
    """
    if exact:
        return exact_percentiles(scores, score, quantiles, by=by)
    s = F.col(score)
    valid = scores.filter(s.isNotNull() & ~F.isnan(s))
    aggs = [F.count(F.lit(1)).alias("scores")]
    for q in quantiles:
        aggs.append(F.percentile_approx(s, F.lit(q), accuracy).alias(f"p{int(round(q * 100))}"))
    return valid.groupBy(*by).agg(*aggs)


def percentile_bands(scores: DataFrame, high=0.99, medium=0.95, by=("date",),
                     score: str = "score") -> DataFrame:
    """risk_level High if score >= p(high), Medium if >= p(medium), else Low.

    Cut-offs are taken over all transformers of the day and joined back (one
    row per day).  A NULL score is Low.  When all scores are equal every scored
    meter is High.
    """
    cuts = score_cutoffs(scores, (medium, high), by=by, score=score)
    hi, med = f"p{int(round(high * 100))}", f"p{int(round(medium * 100))}"
    s = F.col(score)
    level = (F.when(s.isNull(), "Low").when(s >= F.col(hi), "High")
             .when(s >= F.col(med), "Medium").otherwise("Low"))
    return (scores.join(cuts.drop("scores"), list(by), "left")
            .withColumn("risk_level", level).drop(hi, med))


def flagged(banded: DataFrame, zone: str | None = None) -> DataFrame:
    """High and Medium rows; an empty zone means every zone."""
    rows = banded.filter(F.col("risk_level").isin("High", "Medium"))
    return rows.filter(F.col("zone") == F.lit(zone)) if zone else rows


def triage(banded_day: DataFrame, lie=1.5, night=0.6, rate=8.0, limit: int | None = 50,
           zone: str | None = None) -> DataFrame:
    """Loss-ranked list of suspicious meters with band, loss and reason."""
    rows = with_reason(with_loss(flagged(banded_day, zone), rate), lie, night)
    return top_by_loss(rows, limit).select(
        "meter_id", "dt_id", "zone", "risk_level", "est_loss_day", "reason",
        "is_fraud_groundtruth")


def apply_whitelist(rows: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Drop rows whose meter is on the exemption whitelist (exact id match)."""
    return rows.join(whitelist.select("meter_id"), "meter_id", "left_anti")


def theft_hotspots(flag_rows: DataFrame) -> DataFrame:
    """Flagged meters and their loss by zone and transformer."""
    return (flag_rows.groupBy("zone", "dt_id")
            .agg(F.count(F.lit(1)).alias("flags"),
                 F.count_if(F.col("risk_level") == "High").alias("high"),
                 F.sum("est_loss_day").alias("loss")))


def zone_daily_loss(daily: DataFrame, lie=1.5, rate=8.0) -> DataFrame:
    """Money lost per zone and day, with the meter-days the billing rule flags."""
    rows = with_rule_flag(with_loss(daily, rate), lie)
    return (rows.groupBy("zone", "date")
            .agg(F.count(F.lit(1)).alias("meters"),
                 F.sum("rule_flag").cast("long").alias("flagged"),
                 F.sum("est_loss_day").alias("loss"),
                 F.sum(F.when(F.col("rule_flag") == 1, F.col("est_loss_day"))
                       .otherwise(F.lit(0.0))).alias("flagged_loss")))


def kpis(triage_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Headline figures: money lost, Red transformers, number of flags (one row)."""
    t = triage_rows.agg(F.coalesce(F.sum("est_loss_day"), F.lit(0.0)).alias("total_loss"),
                        F.count(F.lit(1)).alias("flags"))
    z = zones.agg(F.coalesce(F.sum("red_dts"), F.lit(0)).cast("long").alias("red_dts"))
    # Both sides are single-row aggregates; the constant key pairs them.
    return (t.withColumn("_k", F.lit(0)).join(z.withColumn("_k", F.lit(0)), "_k")
            .select("total_loss", (F.col("total_loss") / 100000).alias("total_loss_lakh"),
                    "red_dts", "flags"))
