"""Business parameters for the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

Roster = Sequence[tuple[str, str]]

# Items that one analyst is expected to review per business day.
DAILY_GOAL = 772

# Forecast lookback windows and horizon, in days.
HISTORY_DAYS = 21
TREND_HISTORY_DAYS = 84
HORIZON_DAYS = 30

# Suppliers shown on the rebates dashboard, keyed by supplier ID.
SUPPLIER_LABELS = {
    supplier_id: f"Supplier_{letter}"
    for supplier_id, letter in enumerate("ABCDEFGHIJ", start=1)
}

# Placeholder base URLs for the line item review tool and the rebate portal.
LINE_ITEM_URL_BASE = "https://internal-tools/line-item/"
REBATE_URL_BASE = "https://internal-portal/rebates/"


@dataclass(frozen=True)
class Settings:
    """Reporting parameters and output location for a job run.

    Attributes:
        as_of: The run date. Defaults to today in the session time zone.
        roster: First and last names of the analysts on the productivity dashboard.
        brand: The brand to build the catalog for. Defaults to all brands.
        audited_reviewer: The reviewer whose missed matches are listed. Defaults to all reviewers.
        matrix_month: Any date in the month covered by the status matrix. Defaults to the month before `as_of`.
        pipeline_first: The first snapshot date of the daily rebate pipeline. Defaults to the start of its final month.
        pipeline_last: The last end-of-day snapshot date of the daily rebate pipeline. Defaults to `as_of`.
        merge_store_spellings: Whether gap rates and repair hints map misread store names to their canonical store.
        sync_cutoffs: Sync dates at which the operations table is committed during a backfill.
        output_dir: The directory for output tables. Defaults to a new directory under `spark.checkpoint.dir`.
    """

    as_of: date | None = None
    roster: Roster = ()
    daily_goal: int = DAILY_GOAL
    brand: str | None = None
    audited_reviewer: int | None = None
    sample_size: int = 25
    sample_seed: int = 1
    history_days: int = HISTORY_DAYS
    trend_history_days: int = TREND_HISTORY_DAYS
    horizon_days: int = HORIZON_DAYS
    matrix_month: date | None = None
    pipeline_first: date | None = None
    pipeline_last: date | None = None
    merge_store_spellings: bool = False
    supplier_labels: Mapping[int, str] = field(default_factory=SUPPLIER_LABELS.copy)
    line_item_url_base: str = LINE_ITEM_URL_BASE
    rebate_url_base: str = REBATE_URL_BASE
    sync_cutoffs: Sequence[date] = ()
    output_dir: str | None = None

    def __post_init__(self) -> None:
        for name in (
            "sample_size",
            "history_days",
            "trend_history_days",
            "horizon_days",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def url_bases(self) -> dict[str, str]:
        """The line item and rebate base URLs as keyword arguments."""
        return {
            "line_item_url_base": self.line_item_url_base,
            "rebate_url_base": self.rebate_url_base,
        }

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed JSON object in which dates and supplier IDs are strings."""
        unknown_keys = sorted(set(values) - {setting.name for setting in fields(cls)})
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(unknown_keys)}")
        parsers = {
            **dict.fromkeys(
                ("as_of", "matrix_month", "pipeline_first", "pipeline_last"),
                date.fromisoformat,
            ),
            "sync_cutoffs": lambda dates: tuple(map(date.fromisoformat, dates)),
            "roster": lambda names: tuple((first, last) for first, last in names),
            "supplier_labels": lambda labels: {
                int(supplier_id): label for supplier_id, label in labels.items()
            },
        }
        overrides = {name: value for name, value in values.items() if value is not None}
        parsed = {
            name: parse(overrides[name])
            for name, parse in parsers.items()
            if name in overrides
        }
        return cls(**overrides | parsed)


# Example settings with a fictional team, brand and run date, used when a job is called without settings.
EXAMPLE = Settings(
    as_of=date(2025, 10, 23),
    brand="Vornelka",
    audited_reviewer=5000000001,
    pipeline_first=date(2025, 7, 1),
    pipeline_last=date(2025, 10, 31),
    sync_cutoffs=(date(2025, 10, 1), date(2025, 10, 16)),
    roster=(
        ("Avrel", "Brindock"),
        ("Belisse", "Corvath"),
        ("Cadrin", "Dulwex"),
        ("Dessaly", "Ernvolt"),
        ("Émrik", "Falvane"),
        ("Fennix", "Gorsewick"),
        ("Garrev", "Hulvane"),
        ("Hespra", "Ilmquor"),
        ("Ivrin", "Joskell"),
        ("Jorvy", "Kestrane"),
        ("Keldra", "Lumbrask"),
        ("Lorvix", "Marrowen"),
    ),
)
