"""Operators that turn raw text, web pages and conversations into training data for language models.

Nothing else in the library depends on this package. ``README.md`` in this directory describes each operator,
and ``queries`` applies them to the tables in a data directory.

Operators that add columns overwrite existing columns with the same name and preserve all others.
"""
