"""Prediction and clustering models trained on the gold-layer star schema."""
