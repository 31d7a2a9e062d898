"""Batch jobs that store their tables, and batch-logged incremental upkeep of stored tables."""
