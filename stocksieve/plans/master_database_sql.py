"""DuckDB reference query for :mod:`stocksieve.plans.master_database`."""

from stocksieve.plans import shared_sql as sql

MASTER_DATABASE_EXCHANGE = f"SELECT * FROM {sql.DICTIONARY}"
