"""Reusable column expressions.

Everything here is a composition of `pyspark.sql.functions`, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_kw(c="kW") -> Column:
    """Meter firmware faults report NaN; treat them as missing (NULL).

    In Spark NaN sorts above every number and `NaN > 1.5` is true, so leaving
    NaN in place would flag faults as theft.
    """
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio(num, den) -> Column:
    """num / den, NULL when the divisor is zero or NULL (never an error)."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0.0)))


def hour_start(ts="timestamp") -> Column:
    """Start of the clock hour of a zone-less timestamp, still zone-less."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def iso_weekday(ts) -> Column:
    """ISO day of week: Monday = 1 ... Sunday = 7."""
    return (F.weekday(col(ts)) + 1).cast("int")


def whole_number_text(c) -> Column:
    """A number as whole-number text, rounding half to even."""
    return F.bround(col(c), 0).cast("long").cast("string")


def est_loss(real="real_units_day", billed="billed_units_day", rate: float = 8.0) -> Column:
    """Money lost on a meter-day: max(0, real - billed) x rate, 2 decimals, 0 if unknown."""
    loss = F.round(F.greatest(F.lit(0.0), col(real) - col(billed)) * F.lit(rate), 2)
    return F.coalesce(loss, F.lit(0.0))


def reason_text(lie_threshold=1.5, night_threshold=0.6, ratio_col="unit_lie_ratio",
                night_col="night_ratio", real_col="real_units_day",
                billed_col="billed_units_day", tamper_col="tamper_spikes") -> Column:
    """Plain-language reason for a meter-day, parts joined with ' | '.

    Thresholds may be numbers or columns (thresholds in force per day).
    """
    lie_t = lie_threshold if isinstance(lie_threshold, Column) else F.lit(lie_threshold)
    night_t = night_threshold if isinstance(night_threshold, Column) else F.lit(night_threshold)
    lie_part = F.when(
        col(ratio_col) > lie_t,
        F.concat(whole_number_text(real_col), F.lit("u real vs "),
                 whole_number_text(billed_col), F.lit("u billed")))
    night_part = F.when(
        col(night_col) > night_t,
        F.concat(F.lit("High night use ("), whole_number_text(col(night_col) * 100), F.lit("%)")))
    tamper_part = F.when(
        col(tamper_col) > 0, F.concat(col(tamper_col).cast("string"), F.lit(" tampers")))
    joined = F.concat_ws(" | ", lie_part, night_part, tamper_part)
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit("Anomalous consumption pattern"))


def seeded_unit(seed: int, *cols) -> Column:
    """A repeatable number in [0, 1) from a seed and key columns.

    Uses xxhash64 of the seed and keys, so the value depends only on them,
    never on partitioning, row order or the other rows.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))
