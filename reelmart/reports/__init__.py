"""Reports on the joined reviews by calendar, location, platform and account."""
