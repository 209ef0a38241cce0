"""citylake: city-profile crawl data as Spark jobs.

Fetched city pages, listing pages and geographic API responses become typed
tables; runs of pages merge incrementally into a keyed set of tables, in batch
or as a stream; a ranked city report reads the stored tables.
"""
