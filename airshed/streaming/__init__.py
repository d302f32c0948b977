"""Structured Streaming jobs that incrementally update stored tables as data arrives.

Each job processes the data that has arrived since its last run and then stops, so it can be
scheduled at any interval. The checkpoint is stored in the output folder: rerun with the same
`output` to resume. Data can arrive months late, so no job uses a watermark or drops late rows.
"""
