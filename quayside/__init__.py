"""quayside: port-call and cargo statistics on Apache Spark.

The package turns the yearly port-statistics files (berthings, their durations,
cargo movements and container items) into two typed fact tables and answers
monthly traffic, waiting-time, cargo and network questions over them, using
the DataFrame and SQL APIs so that Spark plans, partitions and distributes the
work.

Layout:

* ``functions``  Column-level parsers and rules (timestamps, decimal commas,
  placeholder cells, geography spelling, IMO check digits).
* ``operators``  DataFrame-level building blocks (fact builders, scoped
  monthly statistics, interval and sequence operators, graph iterations).
* ``sources``    Readers and writers: Parquet tables, delimited files, ZIP
  archives, download pages, JDBC, the partitioned lake.
* ``plans``      The named queries and jobs, each a function of
  ``(spark, root)`` where ``root`` is a folder holding the input tables.
* ``streaming``  Structured Streaming ingestion and running aggregates.
"""

__version__ = "0.1.0"
