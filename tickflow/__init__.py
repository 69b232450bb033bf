"""tickflow: market-trade analytics on Spark.

The library turns raw feed frames and keyed topic records into a typed
trade table, answers the dashboard and API questions over stored trades
and alerts, raises price and volume spike alerts over a trailing time
window, and keeps the same results current with Structured Streaming.

Layout:

- ``sources``   readers and writers for frames, topic records and tables
- ``functions`` column expressions shared by the operators (JSON, numbers,
                alert messages)
- ``operators`` DataFrame -> DataFrame transforms, the analytical core
- ``plans``     jobs that read tables from a folder and run the operators
- ``streaming`` Structured Streaming versions of ingest, alerting and the
                live aggregates
"""

__version__ = "0.1.0"
