"""Batch jobs that load landed data into a warehouse. Each is safe to rerun after an interruption."""
