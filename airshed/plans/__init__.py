"""Batch jobs, grouped by subject area.

Each job is a function that takes a SparkSession and a `Source` and returns a DataFrame. Jobs that
publish tables also take an `output` directory. Most jobs have a `<job>.sql` file alongside them:
an independent reference implementation in plain SQL that the tests compare the job against.
"""
