"""Models trained on the star schema. `source` is a warehouse directory, an extract directory or an open star schema."""

from datetime import date

# Default training cutoff. Forecasting models train only on sales before their cutoff date.
DEFAULT_CUTOFF = date(2024, 1, 1)
