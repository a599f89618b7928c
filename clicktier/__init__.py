"""clicktier: web-log analytics and visitor tagging on Apache Spark.

Access-log lines become deduplicated events and first-seen visitor profiles;
events live in a hot tier (recent months) and a cold tier (day-partitioned
history) behind one SQL view; daily jobs write visitor-tag snapshots.

Sub-packages:
  functions  column expressions (log-line tokens, URLs, addresses, calendar)
  sources    fixed-schema readers for lines and warehouse tables, topic records
  operators  DataFrame -> DataFrame transforms (parsing, keys, views, tags, reports)
  plans      whole jobs: the warehouse catalog, tiering, tag snapshots, and
             entry points that take a folder of input tables
  streaming  Structured Streaming ingest and stream-side jobs
"""

__version__ = "0.1.0"
