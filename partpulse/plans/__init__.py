"""The underperforming and trending reports, and their underlying click aggregates."""
