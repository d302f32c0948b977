"""Wildfire reports: cleansing, county assignment and fire season statistics."""
