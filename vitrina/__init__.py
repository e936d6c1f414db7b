"""Listing analytics on Spark.

Turns captured real-estate listing pages, card-text dumps, silver rows and a run
ledger into cleaned, deduplicated, daily and ranked tables, all as DataFrame jobs.
"""

SOURCE_NAME = "depaportal"
SITE_BASE = "https://www.depaportal.example"
