"""Readers and writers for fleet telemetry: Parquet tables, message logs, audit files, unload text."""
