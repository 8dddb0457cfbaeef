"""Incremental table updates between full refreshes, and change history tracking."""
