"""Parquet tables in shared storage, with idempotent writes so that failed jobs can be rerun."""
