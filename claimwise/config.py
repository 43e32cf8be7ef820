"""Run parameters for the claims analytics jobs.

Every threshold the marts and reports depend on lives here, so a caller can
override one value without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ClaimsConfig:
    """Parameters of the line fact, the marts and the denial reports."""

    # Weekly mart: only service dates at least this many days before as-of count.
    maturity_days: int = 60
    # Denied-line proxy: a procedure code needs this many priced lines to stand alone.
    min_code_support: int = 100
    # Fallback tier groups codes by this many leading characters.
    prefix_length: int = 3
    # Completeness: trailing window (days) and the share of its median a week must reach.
    trailing_days: int = 56
    completeness_ratio: float = 0.7
    # Trend window: complete weeks within this many days of the latest complete week.
    trend_days: int = 364
    # Case-mix shift threshold on allowed per claim and claim count.
    mix_threshold: float = 0.15
    # Denial reports.
    lookback_days: int = 14
    queue_size: int = 25
    summary_limit: int = 50
    outcome_window_days: int = 90
    touch_minutes: float = 12.0
    weekly_budget_minutes: float = 600.0
    patterns_per_bucket: int = 5
    tickets: int = 10
    evidence_min_matches: int = 30
    # Executive notebooks.
    pareto_size: int = 10
    dominance_share: float = 0.6
    trend_slice_weeks: int = 13
    rate_stable_pp: float = 0.2
    partial_risk_share: float = 0.2
    daily_capacity: int = 250
    recovery_factor: float = 0.2
    # Joins: a dimension-sized side is broadcast only below this many rows.
    broadcast_max_rows: int = 2_000_000
    # Optional per-bucket touch minutes for the capacity plan.
    touch_minutes_by_bucket: dict = field(default_factory=dict)


@dataclass(frozen=True)
class VolumeConfig:
    """Parameters of the queue-volume diagnostics."""

    baseline_weeks: int = 8
    shift_threshold: float = 0.15
    partial_med: float = 0.10
    partial_high: float = 0.20
    top3_share: float = 0.60
    min_days_outside: int = 2
    limited_history_weeks: int = 13
    directional_history_weeks: int = 26
    sensitivity_windows: tuple = (6, 8)
    trim_fraction: float = 0.10
    business_days: int = 5
    throughputs: tuple = (500, 1000, 2500, 5000)
    invalid_alert_rate: float = 0.05
    watchlist_size: int = 5
