"""Run settings for the smart-meter jobs.

Every threshold, date and rate that the jobs use is a field here, so a nightly
run can move the scoring day or tighten a rule without touching code.  The
defaults describe the March 2026 billing period that the shipped sample covers.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime


@dataclass(frozen=True)
class Settings:
    # Calendar of the period being analysed.
    scoring_day: date = date(2026, 3, 30)
    holidays: tuple[date, ...] = (date(2026, 3, 10), date(2026, 3, 21))
    test_start: datetime = datetime(2026, 3, 24, 0, 0)
    test_end: datetime = datetime(2026, 3, 30, 23, 0)
    # The night whose delivery the nightly run takes up.
    night: date = date(2026, 3, 31)

    # Meter rules: billing-ratio and night-use thresholds, money per kWh.
    unit_lie_threshold: float = 1.5
    night_ratio_threshold: float = 0.6
    rupees_per_kwh: float = 8.0
    billing_days: float = 30.0
    slot_hours: float = 0.25
    theft_prefix: str = "H8"
    peer_prefix_length: int = 3

    # Hours counted as night: [start, end) for the daily feature and for the
    # whole-period night-share check.
    night_hours_feature: tuple[int, int] = (0, 6)
    night_hours_check: tuple[int, int] = (0, 5)

    # A low-load run: kW below this, for more than `low_run_longer_than` slots.
    low_load_kw: float = 0.05
    low_run_longer_than: int = 16

    # Feature lags in rows and the same-hour window in days.
    lags: tuple[int, ...] = (1, 24, 168)
    same_hour_days: int = 7

    # Transformer risk bands, as shares of capacity.
    red_share: float = 0.9
    amber_share: float = 0.7
    snapshot_hour: int = 18
    overload_check_hour: int = 19
    overload_check_dt: str = "DT-000442"

    # Anomaly score bands, as day-wide percentiles.
    high_quantile: float = 0.99
    medium_quantile: float = 0.95
    top_share_quantile: float = 0.97
    triage_limit: int = 50

    # Quality targets of the project.
    naive_mae_target: float = 1.0
    rule_precision_target: float = 60.0
    forecast_gain_target: float = 25.0
    detector_f1_target: float = 0.70

    # Models.
    forecast_trees: int = 100
    forecast_depth: int = 6
    forecast_rate: float = 0.05
    forecast_min_leaf: int = 20
    forecast_max_leaves: int = 31
    detector_trees: int = 300
    detector_subsample: int = 256
    detector_contamination: float = 0.03
    seed: int = 42

    # Dispatch defaults when a zone has no crew.
    default_crew_name: str = "Dispatch Team"
    default_crew_phone: str = "+91-0000000000"
    unknown_zone: str = "Unknown"

    # Parameters of the drill-down and sampling reports.
    drilldown_zone: str = "Central_Market"
    target_dts: tuple[str, ...] = ("DT-000442", "DT-001000")
    search_text: str = "0042"
    history_start: datetime = datetime(2026, 3, 20, 0, 0)
    history_end: datetime = datetime(2026, 3, 27, 0, 0)
    sample_fraction: float = 0.3
    cohort_meters: int = 40
    route_stops: int = 5

    # Scenario cohort shares.
    theft_share: float = 0.03
    gap_share: float = 0.01
    festival_share: float = 0.30
    overload_share: float = 0.1

    # Streaming lateness allowance.
    allowed_lateness: str = "8 days"

    extra: dict = field(default_factory=dict)

    def but(self, **changes) -> "Settings":
        """A copy with some fields changed."""
        return replace(self, **changes)


DEFAULT = Settings()
