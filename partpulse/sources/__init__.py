"""Input tables, their declared schemas and the calendar."""
