"""Readers for delivered files and input tables, and crash-safe table writers."""
