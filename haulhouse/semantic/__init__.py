"""Semantic model: named measures over the star schema, with filters, time calculations and security roles."""
