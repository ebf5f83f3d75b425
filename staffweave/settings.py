"""The settings of an integration run; `examples/settings.yaml` shows all of them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import yaml

from staffweave.model import SOURCES
from staffweave.rules import DEFAULT_RULES, Rules

INPUT_FORMATS = ("files", "bulk", "parquet")
ZONES = ("processed", "rejected", "output")

_REQUIRED_SECTIONS = (
    "inputs",
    "paths",
    "departments",
    "quality_gate",
    "dedup",
    "exchange_rates_to_usd",
)


class SettingsError(ValueError):
    """Raised when a required setting is missing or a value is invalid."""


@dataclass(frozen=True)
class Settings:
    """Input paths, output paths and business rules for a run. `departments` is a mapping or a table path."""

    inputs: Mapping[str, str]
    input_format: str
    departments: Mapping[str, str] | str
    processed: str
    rejected: str
    output: str
    rules: Rules
    golden_view: str | None = None
    quoted_line_breaks: bool = True

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        return cls.from_mapping(yaml.safe_load(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        sections = _get_required(config, _REQUIRED_SECTIONS, "The settings")
        inputs = _get_required(sections["inputs"], SOURCES, "The inputs")
        input_format = sections["inputs"].get("format", "files")
        if input_format not in INPUT_FORMATS:
            raise SettingsError(
                f"The input format must be one of {', '.join(INPUT_FORMATS)}, not {input_format!r}"
            )
        paths = _get_required(sections["paths"], ZONES, "The paths")
        rules = parse_rules(config, Rules(as_of=_to_naive_utc(datetime.now(UTC))))
        return cls(
            inputs,
            input_format,
            sections["departments"],
            **paths,
            rules=rules,
            golden_view=config.get("golden_view"),
            quoted_line_breaks=sections["inputs"].get("quoted_line_breaks", True),
        )


def parse_rules(config: Mapping[str, Any], defaults: Rules = DEFAULT_RULES) -> Rules:
    """Parse the rules from `config`, falling back to `defaults` for missing values."""
    try:
        dedup, bounds, gate = (
            config.get(section) or {}
            for section in ("dedup", "salary_bounds", "quality_gate")
        )
        rates = config.get("exchange_rates_to_usd") or defaults.rates_to_usd
        return Rules(
            as_of=_to_naive_utc(config.get("as_of") or defaults.as_of),
            rates_to_usd={code: float(rate) for code, rate in rates.items()},
            source_priority=tuple(
                dedup.get("source_priority", defaults.source_priority)
            ),
            further_date_formats=tuple(
                config.get("further_date_formats") or defaults.further_date_formats
            ),
            match_threshold=dedup.get("fuzzy_threshold", defaults.match_threshold),
            match_window_days=dedup.get(
                "hire_date_window_days", defaults.match_window_days
            ),
            salary_min=bounds.get("min", defaults.salary_min),
            salary_max=bounds.get("max", defaults.salary_max),
            max_failed_checks=gate.get("max_failed_checks", defaults.max_failed_checks),
        )
    except (AttributeError, TypeError, ValueError) as error:
        raise SettingsError(f"The settings hold an unusable value: {error}") from error


def _get_required(section: Any, keys: tuple[str, ...], label: str) -> dict[str, Any]:
    missing_keys = [
        key
        for key in keys
        if not isinstance(section, Mapping) or section.get(key) is None
    ]
    if missing_keys:
        raise SettingsError(f"{label} lack {', '.join(missing_keys)}")
    return {key: section[key] for key in keys}


def _to_naive_utc(value: Any) -> datetime:
    timestamp = datetime.fromisoformat(str(value))
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
