"""Tillhouse loads raw retail extracts into a validated star schema and builds reports from it."""

__version__ = "0.1.0"
