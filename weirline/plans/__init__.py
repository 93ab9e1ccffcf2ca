"""Built-in jobs for the shop dataset. Each takes ``(spark, data_dir)`` and returns its result.

They show how the library's components fit together. Jobs that write output use a new directory
under ``spark.checkpoint.dir`` and return the data read back from it. Where a job's result can be
expressed in SQL, the matching ``_sql`` module provides a DuckDB reference query for testing.
"""

JOB_MODULES = (
    "loads",
    "recovery",
    "messages",
    "writes",
    "transforms",
    "tables",
    "streams",
    "log_reports",
    "change_reports",
    "file_reports",
)
