"""Data quality reports: rejected rows, values nulled by type casting, key violations and their revenue impact."""
