"""strata: a Spark-native lakehouse toolkit.

Raw trip files are conformed into bronze, silver and gold tables; rows are
fingerprinted, deduplicated and upserted incrementally; reads of protected
sales tables are filtered per user; broker messages and dropped CSV files are
ingested as checkpointed Structured Streaming queries. Every operator is a
DataFrame-to-DataFrame function built from Spark's own expressions, so the
optimizer sees one plan from the scan to the sink.

Subpackages:

* ``sources``   -- batch and streaming readers (Parquet, keyword file selection,
  lookup CSV, message envelopes).
* ``functions`` -- column expressions (date keys, row hash, JSON codecs,
  epoch conversion, CSV line parsing, telemetry flattening).
* ``operators`` -- relational building blocks (conforming, quality rules,
  deduplication, size-checked joins, upserts, row security, sinks).
* ``streaming`` -- idempotent micro-batch sinks and stream ingest jobs.
* ``plans``     -- the end-to-end jobs and reports built from the above.
"""

__version__ = "0.1.0"
