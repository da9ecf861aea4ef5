"""Batch jobs that modify persisted state. Each is safe to rerun after an interruption."""
