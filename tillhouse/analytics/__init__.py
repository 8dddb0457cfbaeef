"""Analytics beyond the standard reports. `source` is a warehouse directory, extract directory or open star schema.

An order is included if it matches every dimension that the analysis joins.
"""
