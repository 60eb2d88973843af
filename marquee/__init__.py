"""Media-catalog and member ETL on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (tables, CSV,
JSON and file readers), ``operators`` (upsert, similarity,
components), ``sinks`` (partitioned Parquet and JDBC), ``plans`` (the jobs)
and ``streaming`` (Structured Streaming jobs). Run ``python -m marquee --list``
for the jobs available from the command line.
"""

__version__ = "0.1.0"
