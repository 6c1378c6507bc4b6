"""Star-schema warehouse loading for a passenger-transport operator, on Spark.

The package turns operational tables (vehicles, staff, maintenance, payroll, passengers,
addresses, trips and tickets) and fetched pages of a tourism-event calendar into seven
dimensions and two fact tables, and offers the data-quality, reporting and streaming jobs
that go with them.

Layout:

- ``tables``      table definitions shared by creation, loading and checking
- ``functions``   column expressions and the per-page HTML card reader
- ``operators``   reusable DataFrame operators (insert-ignore, dense keys, checks, graphs)
- ``sources``     reading operational tables, event CSVs, CSV export, table catalog
- ``plans``       the dimension, fact, event, report and warehouse jobs
- ``streaming``   Structured Streaming versions of the ticket and page jobs
- ``jobs``        one runnable function per job, taking ``(spark, source_dir)``
"""

__all__ = ["tables", "jobs"]
