"""Catalog tables declared in JSON, with partitioning, partition expiration and clustering."""
