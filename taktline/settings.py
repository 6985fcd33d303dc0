"""Plant configuration. Every setting has a default that can be overridden from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date
from typing import Any


def _mapping_field(defaults: dict) -> Any:
    return field(default_factory=defaults.copy)


@dataclass(frozen=True)
class CalendarSettings:
    """Inclusive date range covered by the warehouse."""

    first_day: date = date(2024, 7, 31)
    last_day: date = date(2026, 7, 31)

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the calendar ends on {self.last_day}, before {self.first_day}"
            )

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1


@dataclass(frozen=True)
class LineSettings:
    """Shift, throughput and cycle time settings for the production line."""

    shifts_per_day: int = 3
    shift_minutes: int = 480
    daily_target: int = 80
    min_cycle_minutes: float = 8.0
    oee_target: float = 0.85
    # Multipliers on standard cycle time by skill level, and the bounds for any such multiplier.
    cycle_factors: Mapping[str, float] = _mapping_field(
        {"Junior": 1.15, "Mid": 1.0, "Senior": 0.9}
    )
    cycle_factor_limits: Sequence[float] = (0.5, 2.5)
    # Part category installed by each station type.
    part_categories: Mapping[str, str] = _mapping_field(
        {
            "Chassis Assembly": "Chassis",
            "Interior Assembly": "Interior",
            "Electrical Assembly": "Electrical",
            "Exterior Trim": "Exterior",
            "Powertrain Assembly": "Powertrain",
            "Safety Systems": "Safety",
        }
    )


@dataclass(frozen=True)
class PlanningSettings:
    """Settings for generating production orders and units from demand."""

    # Seasonal demand multipliers, starting with January.
    month_factors: Sequence[float] = (
        0.95,
        0.95,
        1.10,
        1.10,
        1.10,
        1.00,
        0.80,
        0.80,
        1.05,
        1.10,
        1.05,
        0.90,
    )
    weekend_factor: float = 0.35
    lot_size: int = 4
    # Share of electric models on the calendar's first and last day.
    electric_ramp: Sequence[float] = (0.10, 0.30)
    serial_format: str = "JP-%07d"
    shift_shares: Mapping[str, float] = _mapping_field(
        {"Morning": 0.40, "Evening": 0.35, "Night": 0.25}
    )
    seed: int = 42


@dataclass(frozen=True)
class ProductSettings:
    """Bill of materials and trim level pricing settings."""

    # Premium as a fraction of the model's base price, lowest trim level first.
    trim_premiums: Mapping[str, float] = _mapping_field(
        {"Base": 0.0, "Comfort": 0.07, "Luxury": 0.14}
    )
    # Part counts per category for every car, with overrides for electric cars.
    core_quotas: Mapping[str, int] = _mapping_field(
        {
            "Engine": 1,
            "Chassis": 3,
            "Electrical": 2,
            "Interior": 2,
            "Exterior": 3,
            "Powertrain": 2,
            "Safety": 2,
        }
    )
    electric_quotas: Mapping[str, int] = _mapping_field({"Engine": 0, "Powertrain": 4})
    # Additional parts per category for each trim level.
    trim_extras: Mapping[str, Mapping[str, int]] = _mapping_field(
        {
            "Comfort": {"Interior": 1, "Electrical": 1},
            "Luxury": {"Interior": 2, "Safety": 1, "Exterior": 1},
        }
    )
    seed: int = 42


@dataclass(frozen=True)
class CostingSettings:
    """Rates for labor, material and repairs."""

    labor_burden: float = 2.5
    annual_inflation: float = 0.045
    # Fractions of the part price and repair labor cost charged for each resolution.
    repair_part_shares: Mapping[str, float] = _mapping_field(
        {"rework": 0.25, "accepted_with_deviation": 0.0, "scrap": 1.0}
    )
    repair_labor_shares: Mapping[str, float] = _mapping_field(
        {"rework": 1.0, "accepted_with_deviation": 0.2, "scrap": 1.0}
    )


@dataclass(frozen=True)
class DowntimeSettings:
    """Probability and mean duration of downtime events."""

    base_probability: float = 0.045
    max_probability: float = 0.9
    stop_minutes: float = 25.0
    skill_factors: Mapping[str, float] = _mapping_field(
        {"Junior": 1.3, "Mid": 1.0, "Senior": 0.8}
    )
    shift_factors: Mapping[str, float] = _mapping_field(
        {"Morning": 0.9, "Evening": 1.0, "Night": 1.15}
    )
    color_change_probability: float = 0.85
    same_color_probability: float = 0.03
    changeover_minutes: float = 14.0


@dataclass(frozen=True)
class Quality:
    """Expected defect types, severities and resolutions."""

    # Typical defect type for each station type.
    defect_types: Mapping[str, str] = _mapping_field(
        {
            "Welding": "dimensional",
            "Painting": "cosmetic",
            "Chassis Assembly": "assembly",
            "Interior Assembly": "assembly",
            "Electrical Assembly": "electrical",
            "Exterior Trim": "cosmetic",
            "Powertrain Assembly": "functional",
            "Safety Systems": "functional",
            "Final Assembly": "assembly",
            "Quality Check": "dimensional",
        }
    )
    severity_weights: Mapping[str, float] = _mapping_field(
        {"minor": 0.74, "major": 0.21, "critical": 0.05}
    )
    # Weight shifted away from minor at maximum part complexity, and the fraction moved to major.
    complexity_shift: float = 0.25
    major_share_of_shift: float = 0.7
    # Weight shifted from minor to critical for functional defects.
    functional_shift: float = 0.05
    min_minor_weight: float = 0.05
    # Probability of each resolution, by severity.
    resolution_mix: Mapping[str, Mapping[str, float]] = _mapping_field(
        {
            "minor": {"rework": 0.90, "accepted_with_deviation": 0.10, "scrap": 0.0},
            "major": {"rework": 0.87, "accepted_with_deviation": 0.05, "scrap": 0.08},
            "critical": {
                "rework": 0.65,
                "accepted_with_deviation": 0.05,
                "scrap": 0.30,
            },
        }
    )
    containment_days: int = 7


@dataclass(frozen=True)
class RiskRuleSettings:
    """Parameters of the plant's multiplicative rule for per-operation defect probability."""

    base_rate: float = 0.003
    max_probability: float = 0.15
    skill_factors: Mapping[str, float] = _mapping_field(
        {"Junior": 1.6, "Mid": 1.0, "Senior": 0.6}
    )
    shift_factors: Mapping[str, float] = _mapping_field(
        {"Morning": 0.9, "Evening": 1.0, "Night": 1.25}
    )
    downtime_factor: float = 2.0
    quality_check_factor: float = 0.2
    reliability_scale: float = 1.5
    complexity_scale: float = 0.8
    target_yields: Sequence[float] = (0.90, 0.93, 0.96)


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings for the defect classifiers."""

    test_share: float = 0.2
    cutoff_date_id: int = 20260301
    l2_strength: float = 1.0
    max_iterations: int = 1000
    n_trees: int = 200
    max_depth: int = 10
    # Rows with the same features and label are bootstrapped as at most this many equally weighted
    # samples, preserving their total weight. Use None (0 in TOML) to sample individual rows.
    draws_per_pattern: int | None = 16
    # Number of candidate split thresholds per numeric feature.
    split_candidates: int = 64
    # Number of partitions for bootstrap sampling. Like the seed, it affects which rows are sampled.
    forest_tasks: int = 8
    seed: int = 42


@dataclass(frozen=True)
class MonitoringSettings:
    """Alerting and batching settings for the streaming monitors."""

    alert_threshold: float = 0.015
    period_days: int = 7
    # Maximum gap between the arrival times of a defect and its operation.
    match_hours: int = 168
    # Maximum files per micro-batch, and minimum number of batches for the initial backfill.
    max_files_per_batch: int = 1000
    backfill_batches: int = 3


@dataclass(frozen=True)
class SourceSettings:
    """Read options for raw tables."""

    # Whether quoted CSV fields may contain line breaks. If not, large files are split across tasks.
    csv_line_breaks: bool = True


@dataclass(frozen=True)
class Settings:
    """All settings, grouped by section."""

    calendar: CalendarSettings = field(default_factory=CalendarSettings)
    line: LineSettings = field(default_factory=LineSettings)
    planning: PlanningSettings = field(default_factory=PlanningSettings)
    product: ProductSettings = field(default_factory=ProductSettings)
    costing: CostingSettings = field(default_factory=CostingSettings)
    downtime: DowntimeSettings = field(default_factory=DowntimeSettings)
    quality: Quality = field(default_factory=Quality)
    risk_rule: RiskRuleSettings = field(default_factory=RiskRuleSettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    monitoring: MonitoringSettings = field(default_factory=MonitoringSettings)
    sources: SourceSettings = field(default_factory=SourceSettings)

    def override(self, **sections: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, e.g. ``override(costing={"labor_burden": 2})``."""
        unknown = sections.keys() - {section.name for section in fields(self)}
        if unknown:
            raise ValueError(f"unknown settings sections: {', '.join(sorted(unknown))}")
        updated = {
            name: replace(getattr(self, name), **values)
            for name, values in sections.items()
        }
        return replace(self, **updated)

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file with one table per section, falling back to defaults."""
        with open(path, "rb") as file:
            return cls().override(**tomllib.load(file))


DEFAULTS = Settings()
