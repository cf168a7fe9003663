"""Spark analytics for pawned-jewellery auctions.

Turns catalog and results documents, saved listing payloads and download
records into typed lot, bid and buyer tables, prices lots against the spot
gold rate and answers market questions, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
