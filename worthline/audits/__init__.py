"""Data quality checks for raw API payloads and stored snapshots."""
