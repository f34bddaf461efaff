"""Shared infrastructure for streaming jobs: execution, exactly-once sinks and incremental refresh."""
