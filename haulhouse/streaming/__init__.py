"""Structured Streaming jobs for truck telematics and for continuous silver loads."""
