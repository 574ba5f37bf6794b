"""Data quality checks on the inputs, and on how input errors affect the reports."""
