"""Batch jobs that orchestrate the collectors and the warehouse, including the full daily run."""
