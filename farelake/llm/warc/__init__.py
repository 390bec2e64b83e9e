"""Web archive support: WARC records inside ZIP packages (WACZ), accessed with byte-range reads."""
