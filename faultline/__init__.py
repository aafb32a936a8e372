"""faultline: Spark-native analytics for application exception messages.

Producers store one JSON message per exception under a 30-character composite
row key.  faultline reads that message table (and its workflow change log,
count snapshots and business catalog) as DataFrames and computes the reports
an operations team runs over it: recent and backlog warning/error counts per
system, business and error type, the business catalog, workflow and latency
analytics, text profiling and rule matching, and continuous windowed counts
with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function built from native
Spark column expressions, so Catalyst can prune columns, push filters into
the scan and plan partial aggregation.
"""

__version__ = "0.1.0"
