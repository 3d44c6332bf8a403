"""Data quality: individual checks that return violations, the full suite, and the quarantine."""
