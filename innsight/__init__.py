"""innsight: hotel, booking and weather data jobs on Spark.

The package is organised by layer:

* ``functions``  – column expressions (date parsing, geohash, JSON codec, labels).
* ``operators``  – ``DataFrame -> DataFrame`` building blocks (validation, matching,
  upserts, reports).
* ``sources``    – readers and writers for the tables, files, JDBC and the message log.
* ``plans``      – the named jobs, each a function of ``(spark, root)`` that reads the
  tables under ``root`` and returns a DataFrame.
* ``streaming``  – Structured Streaming versions of the log and booking loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
