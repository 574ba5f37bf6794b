"""Analytical queries over the reports and the underlying demand data."""
