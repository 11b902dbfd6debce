"""Batch jobs that write to the layer store. Each job detects its own pending work and is safe to rerun."""
