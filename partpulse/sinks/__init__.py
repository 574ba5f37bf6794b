"""Output tables and the shared scratch folder."""
