"""Default settings for the built-in queries."""

from timbreline.settings import Settings, YearRange

# Pin the last year so that results for a given snapshot do not depend on the run date.
YEARS = YearRange(1950, 2026)

SETTINGS = Settings(years=YEARS)
