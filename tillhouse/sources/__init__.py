"""Readers that load extracts, incoming files, API responses and documents into raw tables."""
