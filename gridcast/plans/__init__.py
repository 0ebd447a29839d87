"""The jobs. Each public job is a function of ``(spark, data_dir)`` that reads
the raw tables of ``data_dir`` and returns a DataFrame."""
