"""Models fitted to reviews and accounts."""
