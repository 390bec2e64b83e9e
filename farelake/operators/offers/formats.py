"""Registry of supported response formats.

Each format is a module that defines four names:

* ``SITES``: the sites that use the format.
* ``is_error(document)``: checks whether a readable response reports a failure instead of results.
* ``requests(searches, replies)``: returns the requests each search needs, given its replies so far.
* ``offers(searches, replies)``: returns the offers, with any subset of the ``schemas.OFFERS`` columns.

The last two take the prepared searches and classified replies, filtered to the format's sites.
"""

from farelake.operators.offers import combo, entity, flat, oneway, polled, relay, rowset

FORMATS = (polled, relay, oneway, entity, rowset, flat, combo)
KNOWN_SITES = tuple(site for site_format in FORMATS for site in site_format.SITES)
