"""Normalise each site's raw responses into a common offer schema.

``replies`` classifies the responses, each site's module normalises its own format, and ``normalise`` runs
them all and applies the search filters. To add a site, write a module for it and register it in ``formats``.

IDs are scoped to a single response, so they are resolved within the row, before arrays are exploded.
This avoids both a join and copying a lookup table for every offer.

Building these expressions takes thousands of JVM calls, so the large ones are cached. A streaming query
would otherwise rebuild them for every micro-batch.
"""
