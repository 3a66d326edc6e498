"""Thresholds and keyword lists for filtering postings and salaries."""

import tomllib
from dataclasses import dataclass, replace
from typing import TypeVar

# Postings known to have an incorrect salary. They are dropped when no denylist table is given.
DEFAULT_DENIED_IDS = ("MCF-2024-0351969", "MCF-2024-0492535")


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules that select regular, monthly-paid jobs with plausible values.

    Attributes:
        unused_columns: Columns that are empty or constant in every export.
        employment_types: Allowed employment types, matched exactly.
        title_keywords: Case-insensitive substrings of a cleaned title that indicate casual work.
        hourly_rate_pattern: Regular expression that matches an hourly rate in a cleaned title.
        max_salary: Maximum average salary for tier A.
        max_years: Maximum years of required experience for tier B.
        min_salary: Minimum average salary for tier C.
    """

    unused_columns: tuple[str, ...] = ("occupationid", "status_id", "salary_type")
    employment_types: tuple[str, ...] = ("Permanent", "Full Time", "Contract")
    title_keywords: tuple[str, ...] = (
        "parttime",
        "part time",
        "intern",
        "temp",
        "freelance",
        "flexible",
    )
    hourly_rate_pattern: str = r"\d ?(?:hour|hr|per hour|per hr)"
    max_salary: float = 400_000.0
    max_years: int = 40
    min_salary: float = 3_000.0


@dataclass(frozen=True)
class SalaryRules:
    """Outlier thresholds and minimum group sizes for the salary analysis.

    Attributes:
        min_plausible: Minimum plausible monthly salary.
        max_plausible: Maximum plausible monthly salary.
        fence_factor: IQR multiplier for the distance between a quartile and its outlier fence.
        min_level_rows: Minimum number of plausible salaries to compute an experience level's fences.
        min_group_rows: Minimum number of jobs for an industry or title to be reported.
        large_industry_rows: An industry with more jobs than this counts as large.
    """

    min_plausible: float = 1_000.0
    max_plausible: float = 50_000.0
    fence_factor: float = 1.5
    min_level_rows: int = 10
    min_group_rows: int = 10
    large_industry_rows: int = 1_000

    def __post_init__(self) -> None:
        if not 0 < self.min_plausible <= self.max_plausible:
            raise ValueError("plausible salaries must form a positive range")
        if self.fence_factor < 0:
            raise ValueError("fence_factor must not be negative")


CLEANING_RULES = CleaningRules()
SALARY_RULES = SalaryRules()

Rules = TypeVar("Rules", CleaningRules, SalaryRules)


def load_rules(path: str) -> tuple[CleaningRules, SalaryRules]:
    """Load the `[cleaning]` and `[salary]` tables of a TOML file, using defaults for omitted rules."""
    with open(path, "rb") as file:
        sections = tomllib.load(file)
    if unknown_sections := sections.keys() - {"cleaning", "salary"}:
        raise ValueError(
            f"unknown sections in {path}: {', '.join(sorted(unknown_sections))}"
        )
    cleaning_rules = _apply_overrides(CLEANING_RULES, sections.get("cleaning", {}))
    return cleaning_rules, _apply_overrides(SALARY_RULES, sections.get("salary", {}))


def _apply_overrides(defaults: Rules, overrides: dict[str, object]) -> Rules:
    validated_overrides = {}
    for name, value in overrides.items():
        if name not in vars(defaults):
            raise ValueError(f"unknown rule: {name}")
        field_type = type(getattr(defaults, name))
        if not isinstance(
            value, {tuple: list, float: int | float}.get(field_type, field_type)
        ):
            raise ValueError(f"rule {name} cannot be {value!r}")
        validated_overrides[name] = field_type(value)
    return replace(defaults, **validated_overrides)
