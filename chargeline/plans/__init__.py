"""The vehicle jobs.  Every public job is a function of ``(spark, tables_dir, ...)`` that reads
the landed export tables in ``tables_dir`` and returns a DataFrame."""
