"""DuckDB reference query for the final result of :mod:`stocksieve.streaming.sheets`."""

from stocksieve.plans.ingest_sql import RAW_SHEET_ROWS

LOADED_SHEET_ROWS = RAW_SHEET_ROWS
