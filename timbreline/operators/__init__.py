"""DataFrame transformations for each harvest step, and their shared skew-safe utilities."""
