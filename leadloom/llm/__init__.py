"""LLM training corpus preparation: filtering, deduplication, redaction, mixing, packing and sealing.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators treat null text as
empty, read texts of any length without truncation, and return an empty result for empty input.
Operators that add columns overwrite existing columns of the same name and preserve all others.
Operators that return a new table ignore any input columns they don't reference.
"""
