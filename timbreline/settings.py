"""Build configuration: instrument and country counts, sample size and release year range."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

# Instruments that are looked up before the rest of the catalog, in this order.
PRIORITY_TERMS = (
    "Piano",
    "Guitar",
    "Drums",
    "Bass",
    "Violin",
    "Synthesizer",
    "Saxophone",
    "Trumpet",
)

# ISO 3166-1 codes of the countries that the census ranks. Their order breaks ties.
CANDIDATE_COUNTRIES = tuple("""
    US GB DE FR JP CA AU IT ES BR SE NL NO DK FI IE BE CH AT PT PL CZ HU RO GR TR RU UA
    HR RS BG SI SK EE LV LT IS MX AR CL CO PE VE UY PY BO EC CR PA DO CU GT SV HN NI JM
    TT PR ZA NG KE GH MA TN EG IL SA AE IN PK BD LK NP TH VN MY SG ID PH KR CN TW HK NZ
    """.split())

# Number of hits per result page from the search service.
PAGE_SIZE = 100

# Case-insensitive strings that parse as true for boolean settings.
_TRUE_VALUES = ("1", "true", "yes")

# Settings that accept string overrides, mapped to (field name, parser).
TEXT_SETTINGS = {
    "INSTRUMENT_COUNT": ("instrument_count", int),
    "COUNTRY_SAMPLE_RATIO": ("sample_ratio", float),
    "MAX_SAMPLE_PER_COUNTRY": ("country_cap", int),
    "OFFICIAL_ONLY": ("official_only", lambda text: text.lower() in _TRUE_VALUES),
}


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of valid release years, ending in the current year by default."""

    first: int = 1950
    last: int = field(default_factory=lambda: datetime.now(timezone.utc).year)

    def __post_init__(self) -> None:
        if not 0 <= self.first <= self.last <= 9999:
            raise ValueError(
                f"not a range of four-digit years: {self.first} to {self.last}"
            )

    def __len__(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class Settings:
    """The parameters of a build.

    A build covers ``instrument_count`` instruments in the top ``country_count`` countries. It
    samples ``sample_ratio`` of each country's recordings, up to ``country_cap``, in pages of
    ``page_size``. With ``official_only``, recordings that were never officially released are excluded.
    """

    instrument_count: int = 30
    country_count: int = 10
    sample_ratio: float = 0.1
    country_cap: int = 5000
    page_size: int = PAGE_SIZE
    official_only: bool = False
    years: YearRange = field(default_factory=YearRange)

    def __post_init__(self) -> None:
        for name in (
            "instrument_count",
            "country_count",
            "sample_ratio",
            "country_cap",
        ):
            value = getattr(self, name)
            if not math.isfinite(value) or value < 0:
                raise ValueError(f"{name} must be zero or more, not {value!r}")
        if self.page_size < 1:
            raise ValueError(f"page_size must be at least 1, not {self.page_size!r}")

    @property
    def largest_quota(self) -> int:
        """The per-instrument quota for a country that reaches the cap."""
        return max(1, math.ceil(self.country_cap / max(self.instrument_count, 1)))

    def with_text(self, values: Mapping[str, str]) -> Settings:
        """Return a copy with ``TEXT_SETTINGS`` overrides parsed from ``values``, e.g. ``os.environ``."""
        overrides = {}
        for name, (field_name, parse) in TEXT_SETTINGS.items():
            if name in values:
                try:
                    overrides[field_name] = parse(values[name])
                except ValueError:
                    raise ValueError(
                        f"{name} must be a number, not {values[name]!r}"
                    ) from None
        return replace(self, **overrides)
