"""Instrument trends from music recording metadata, built and analysed with Spark."""

from timbreline.settings import Settings, YearRange

__all__ = ["Settings", "YearRange"]
__version__ = "0.2.0"
