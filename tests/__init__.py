"""Tests for the haulhouse library."""
