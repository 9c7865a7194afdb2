"""Ready-made reports and jobs over a folder of tables, one function per query.

Every function takes ``(spark, root)``, where ``root`` is a folder holding the tables as
``<name>.parquet`` (``ride_log``, ``ride_bronze``, ``ride_silver``, ``daily_gold``,
``progress_marks``, ``fare_log``, ``price_feed``, ``trip_files``), and returns a DataFrame.
Jobs that write work on copies under a fresh folder of the session's shared root and return
the table they wrote; the input tables are never modified.
"""
