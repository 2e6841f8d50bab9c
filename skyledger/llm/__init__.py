"""Operators that turn raw pages and documents into training data for language models.

Unless documented otherwise, they read only ``doc_id`` and ``text``, so extra input columns never cause name
collisions. Null text is treated as an empty string, and empty input produces an empty result.
"""
