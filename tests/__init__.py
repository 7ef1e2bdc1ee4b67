"""Library test suite. All names, titles and IDs in the test data are synthetic."""
