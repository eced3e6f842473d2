"""Audit reports on ingestion, data quality and job failures."""
