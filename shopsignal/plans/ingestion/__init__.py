"""Ingestion of text feeds and topics into tables, and data quality checks."""
