"""Batch jobs that read tables from a data directory, apply operators and write the outputs.

Every job takes ``(spark, data_dir)`` and returns its main result. Jobs that write also take
``out_dir``, the directory of a :class:`stocksieve.sources.store.Store`, which defaults to a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with DuckDB
reference queries, which the tests compare against the job results.
"""
