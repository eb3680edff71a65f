"""Predefined jobs and reports. Each takes ``(spark, data_dir)`` and reads a directory of Parquet tables."""
