"""Structured Streaming jobs that keep tables in the layer store up to date."""
