"""Monitoring network jobs: current samples, instrument health and site locations."""
