"""Data quality checks for any DataFrame, run individually or as a declarative suite."""
