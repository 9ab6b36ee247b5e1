"""Readers and writers for Parquet tables, raw CSV exports, CSV releases and the mock cohort."""
