"""Readers and writers for input tables, small text files and the output directories maintained by jobs."""
