"""tidemark: keyed event-time processing on Spark.

The library turns raw text line feeds into typed event tables and computes
windowed, session and running aggregates, lateness audits, changelogs of joins
and grouped sums, and their Structured Streaming forms, using only Spark's
public DataFrame API.

Subpackages:

* ``sources``   -- reading line feeds as tables or file streams, writing results.
* ``functions`` -- column expressions: line splitting and strict integer parsing,
  epoch-millisecond times, record rendering.
* ``operators`` -- DataFrame -> DataFrame operators (parsing, windows, lateness,
  keyed state, changelogs, joins, callers' functions).
* ``streaming`` -- the Structured Streaming forms of the stateful jobs.
* ``plans``     -- complete jobs over a folder of feeds, one function per job.
"""

__version__ = "0.1.0"
