"""Continuous versions of ingest, scoring and customer / daily aggregates."""
