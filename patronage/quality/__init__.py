"""Data quality: checks that return violations, a suite that counts them, and quarantine of invalid rows."""
