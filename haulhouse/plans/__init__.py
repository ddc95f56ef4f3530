"""Batch jobs that apply the layer transforms to stored tables and maintain watermarks and run logs."""
