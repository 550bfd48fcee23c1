"""Data quality checks for input files, lookup tables and flights, and reconciliation of the two rule sets."""
