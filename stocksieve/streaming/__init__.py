"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Data can arrive arbitrarily late in this domain, so no job sets a watermark or drops late rows,
and no result depends on arrival order. A job restarted with the same ``out_dir`` resumes from its
checkpoint. Each module has a companion ``*_sql.py`` that defines its final results in DuckDB SQL.
"""
