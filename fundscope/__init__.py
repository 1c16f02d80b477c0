"""fundscope: Spark jobs that ingest, clean, audit and report on private-fund offering notices.

The library is a set of ``Column -> Column`` and ``DataFrame -> DataFrame`` functions built from
Spark's built-in expressions, composed into batch stages (ingest, clean, audit, publish, report)
and one Structured Streaming ingest.
"""

__version__ = "0.1.0"
