"""Ingestion, validation and export of the JSON feeds."""
