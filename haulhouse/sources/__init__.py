"""Data access for landing files, bronze extracts and lakehouse tables."""
