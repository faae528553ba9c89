"""Column expressions shared by the operators (all JVM-side built-ins)."""

from gridsight.functions.expressions import (
    clean_kw,
    est_loss,
    hour_start,
    iso_weekday,
    reason_text,
    ratio,
    seeded_unit,
    whole_number_text,
)

__all__ = [
    "clean_kw", "est_loss", "hour_start", "iso_weekday", "reason_text", "ratio",
    "seeded_unit", "whole_number_text",
]
