"""Batch jobs that publish tables. Each writes a `TableSet` and is safe to rerun."""
