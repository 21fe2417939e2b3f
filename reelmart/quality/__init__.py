"""Data quality checks for delivered files, XML logs and staging, and load reconciliation reports."""
