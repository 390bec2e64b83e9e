"""Brute-force Python reference implementations of queries that are hard to express in SQL.

Each takes a ``Tables`` object and returns rows as dicts, where a missing key represents a null value.
"""
