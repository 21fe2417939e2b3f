"""Batch jobs for staging, the star schema, the daily refresh and maintenance."""
