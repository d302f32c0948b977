"""Wildfire smoke exposure jobs, which join readings, fires and population."""
