"""fitforge: record-cleaning pipelines for fitness catalogs on Spark.

The package turns raw exercise records (nested JSON envelopes) and gym-member
rows (flat CSV, every field text) into clean, enriched and deduplicated
tables.  Everything is expressed as Spark ``Column`` and ``DataFrame``
operations so the same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  -- ``Column -> Column`` helpers (trim, recode, buckets, ...)
* ``operators``  -- ``DataFrame -> DataFrame`` steps (validation, dedup, ...)
* ``sources``    -- readers for the landing zone, feeds, envelopes and CSVs
* ``sinks``      -- JSON / CSV / JDBC writers and table merges
* ``plans``      -- the jobs and reports built from the pieces above
* ``streaming``  -- incremental, checkpointed versions of the ingest jobs
"""

__version__ = "0.1.0"
