"""Fare-card analytics and data-quality checks on PySpark."""
