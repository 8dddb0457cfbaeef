"""Definitions of the six warehouse tables as lazy query plans over the raw extracts."""
