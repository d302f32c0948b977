"""Data sources and sinks: tables, object storage buckets, archives and job outputs."""
