"""Skew-resistant DataFrame operators."""
