"""Tests for the text operators. All texts, pages and chat turns in the test data are synthetic."""
