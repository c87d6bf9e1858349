"""Social-media opinion beside broadcast advertising, by TV market and time, on Spark.

The package turns a raw post-stream archive and a TV ad feed into dashboard tables:

* ``sources``   - readers and writers for the raw tables, CSV/text feeds and output tables.
* ``functions`` - ``Column`` builders (labels, time parsing, buckets, JSON checks).
* ``operators`` - ``DataFrame -> DataFrame`` steps (parsing, sentiment, location,
  airings, fuzzy market matching, accounts, rollups, reports).
* ``plans``     - end-to-end jobs that read the input tables from a folder and
  return (and where needed write) a result table.
* ``streaming`` - Structured Streaming jobs over the archive: incremental
  enrichment, track filtering and archiving, running counts and rollup merges.
"""

__version__ = "0.1.0"
