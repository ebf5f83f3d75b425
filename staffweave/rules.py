"""The business parameters of an integration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from staffweave.model import SOURCES

INTEGRATION_DATE = datetime(2026, 1, 1)

# US dollars per unit of each payroll currency.
RATES_TO_USD = {"USD": 1.0, "EUR": 1.08, "GBP": 1.27}
# Use as `max_failed_checks` to pass the quality gate even if every golden table check fails.
PERMISSIVE_MAX_FAILED_CHECKS = 15


@dataclass(frozen=True)
class Rules:
    """Thresholds, rates and priorities. Jobs use `as_of` instead of the system clock, so reruns are deterministic."""

    as_of: datetime = INTEGRATION_DATE
    rates_to_usd: Mapping[str, float] = field(default_factory=RATES_TO_USD.copy)
    source_priority: tuple[str, ...] = SOURCES
    further_date_formats: tuple[str, ...] = ()
    match_threshold: float = 88
    match_window_days: int = 30
    salary_min: float = 15_000
    salary_max: float = 2_000_000
    max_failed_checks: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.match_threshold <= 100:
            raise ValueError(
                f"match_threshold must be above 0 and at most 100, not {self.match_threshold}"
            )
        if self.match_window_days < 0 or self.max_failed_checks < 0:
            raise ValueError(
                "match_window_days and max_failed_checks cannot be negative"
            )
        if self.salary_min > self.salary_max:
            raise ValueError("salary_min cannot exceed salary_max")


DEFAULT_RULES = Rules()
