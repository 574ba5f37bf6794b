"""Models trained on weekly demand and click log data."""
