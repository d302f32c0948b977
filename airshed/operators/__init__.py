"""Skew-tolerant DataFrame operators that are independent of file I/O and jobs."""
