"""Runnable jobs and reports, each a function of ``(spark, source_dir)``.

``source_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back from storage.
"""
