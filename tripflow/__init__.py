"""tripflow: an incremental raw -> typed -> summary engine for taxi-trip messages on Spark.

Raw JSON trip messages arrive on a partitioned message log. ``tripflow`` loads them into a
bronze table once each, parses them into typed silver trips, and keeps a daily gold summary
current by recomputing only the pickup days that new or late trips touch. Progress is kept as
per-stage marks so that every job can be stopped and rerun without duplicating rows.

Subpackages:

* ``functions``  - column expressions (payload text, JSON parsing, timestamps, messages).
* ``operators``  - DataFrame -> DataFrame transforms (envelopes, summaries, marks, ids, upsert).
* ``sources``    - readers and writers (message logs, Parquet stores, JDBC).
* ``streaming``  - Structured Streaming versions of the loaders and summaries.
* ``plans``      - the end-to-end jobs (bronze load, silver load, gold refresh, lake flow).
* ``queries``    - ready-made reports and jobs over a folder of tables, one function per query.
"""

__version__ = "0.1.0"
