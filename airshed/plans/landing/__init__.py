"""Ingest files from the publisher's catalog into category folders and load them into tables."""
