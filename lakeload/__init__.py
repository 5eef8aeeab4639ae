"""lakeload: load operational data into a raw-layer lakehouse with Spark and keep it current.

The package is a set of DataFrame-in, DataFrame-out functions with I/O at the edges:

* ``sources``    read relational tables (JDBC), document exports (JSON lines) and lake tables;
* ``functions``  column expressions: Extended-JSON unwrapping, UTC calendar parts, text normalisation;
* ``operators``  cursors and high-water marks, keyed merges, deduplication, graph components, statistics;
* ``sinks``      overwrite, partition-wise rewrite, schema guard, compaction of lake tables;
* ``plans``      the load jobs and the reports built on the loaded tables;
* ``streaming``  change-stream jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
