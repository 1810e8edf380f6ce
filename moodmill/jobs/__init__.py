"""Batch jobs that persist their results to a folder and are safe to rerun after an interruption."""
