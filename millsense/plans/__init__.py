"""End-to-end jobs. Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the Parquet tables by name
(``telemetry.parquet``, ``scoring_requests.parquet``, ...). Jobs that write
reports, models or curated tables put them in a new run folder below
``spark.checkpoint.dir``.
"""
