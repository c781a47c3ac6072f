"""fixledger: ingest FIX trading logs into queryable Spark tables.

The package reads raw exchange logs (text or CSV, batch or as a stream of landed
files), keeps each message's file and row lineage, validates and decodes every
message against per-venue FIX data dictionaries with DataFrame operations, stores
good messages as JSON and VARIANT, quarantines bad ones with a reason, and reports
on every load.

Layout:

* ``sources``    -- landing tables, profiles, dictionary files, log scans.
* ``functions``  -- column expressions: text helpers, framing, JSON building.
* ``operators``  -- dictionary tables, message checks and decode, sinks, reports.
* ``plans``      -- end-to-end jobs (ingest one venue, all venues, re-runs).
* ``streaming``  -- incremental ingest of newly landed files.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
