from datetime import datetime, timezone

import pytest

from timbreline import Settings, YearRange
from timbreline.settings import CANDIDATE_COUNTRIES, PRIORITY_TERMS


def test_missing_text_settings_use_defaults():
    assert Settings().with_text({"HOME": "/somewhere"}) == Settings(
        30, 10, 0.1, 5000, 100, False
    )


def test_text_settings_are_parsed():
    overrides = {
        "INSTRUMENT_COUNT": "12",
        "COUNTRY_SAMPLE_RATIO": "0.29",
        "MAX_SAMPLE_PER_COUNTRY": "500",
    }
    assert Settings().with_text(overrides) == Settings(
        instrument_count=12, sample_ratio=0.29, country_cap=500
    )


@pytest.mark.parametrize(
    "text, on",
    [("1", True), ("TRUE", True), ("Yes", True), ("on", False), (" yes", False)],
)
def test_official_only_flag_is_parsed(text, on):
    assert Settings().with_text({"OFFICIAL_ONLY": text}).official_only is on


@pytest.mark.parametrize(
    "name, text",
    [
        ("INSTRUMENT_COUNT", "many"),
        ("INSTRUMENT_COUNT", "1.5"),
        ("COUNTRY_SAMPLE_RATIO", "nan"),
        ("COUNTRY_SAMPLE_RATIO", "-0.1"),
        ("MAX_SAMPLE_PER_COUNTRY", ""),
    ],
)
def test_invalid_numbers_are_rejected(name, text):
    with pytest.raises(ValueError):
        Settings().with_text({name: text})


def test_year_range_ends_at_current_year_by_default_and_validates_bounds():
    assert YearRange() == YearRange(1950, datetime.now(timezone.utc).year)
    with pytest.raises(ValueError):
        YearRange(2000, 1999)


def test_default_lists_match_snapshot_lists(data):
    assert PRIORITY_TERMS == tuple(term for _, term in sorted(data.terms.collect()))
    assert CANDIDATE_COUNTRIES == tuple(
        code for _, code in sorted(data.candidates.collect())
    )
