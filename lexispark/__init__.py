"""lexispark: turn encyclopedia and dictionary HTML dumps into clean dictionary tables.

The library is a set of DataFrame operators and batch/streaming jobs on Apache Spark:
parse and quarantine NDJSON dump lines, clean article HTML for a profile, keep the newest
revision of every article, derive outlines, stylesheet module lists and lookup tables,
and ingest new shards incrementally.
"""

__version__ = "0.1.0"
