"""Staging, star-schema warehouse and analytics for film reviews and their access logs."""
