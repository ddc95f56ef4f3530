"""Haulhouse: a road freight lakehouse on Spark, from landing files and truck telematics to reports."""

__version__ = "0.1.0"
