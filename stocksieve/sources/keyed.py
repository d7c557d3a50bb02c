"""Incremental upserts, deduplication and compaction for stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stocksieve.session import materialize
from stocksieve.sources import files
from stocksieve.sources.store import Store

# An incrementally loaded table is compacted once it has more than this many parts.
MAX_PARTS = 16


def find_new_rows(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` missing from table ``name``, which may not exist yet."""
    return df.subtract(store.read(name)) if store.has(name) else df.distinct()


def compact_parts(
    store: Store,
    name: str,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_parts: int = MAX_PARTS,
) -> None:
    """Compact a table's most recent parts into one when it has more than ``max_parts``.

    An older part is included only if it is no larger than all later parts combined, so small
    loads never trigger a rewrite of a large table.
    """
    folders = store.folders(name)
    if len(folders) > max_parts:
        sizes = [files.size(store.spark, folder) for folder in folders]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        store.rewrite_last(
            name, len(sizes) - next(start_indices, len(sizes) - 2), combine
        )


def append_new_rows(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Append the distinct rows of ``df`` that are not already stored, and return the table.

    The table is created if it does not exist and left unchanged if there are no new rows.
    """
    if not store.has(name):
        return store.save(name, df.distinct())
    new_df = materialize(find_new_rows(store, name, df))
    if not new_df.isEmpty():
        store.commit(append={name: new_df})
    return store.read(name)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    ``combine`` reduces any mix of stored and incoming rows to one row per key. It is applied to
    each batch before appending, and across parts on read. The smaller parts are compacted once
    there are more than ``max_parts``.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    max_parts: int = MAX_PARTS

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key."""
        df = store.read(self.name)
        return df if len(store.folders(self.name)) == 1 else self.combine(df)

    def load(self, df: DataFrame) -> dict[str, DataFrame]:
        """Return the ``append`` mapping for a commit that upserts ``df`` into the table."""
        return {self.name: self.combine(df)}

    def compact(self, store: Store, force: bool = False) -> None:
        """Compact recent parts if ``max_parts`` is exceeded, or all parts if ``force`` is set."""
        if not force:
            compact_parts(store, self.name, self.combine, self.max_parts)
        elif len(store.folders(self.name)) > 1:
            store.commit(replace={self.name: self.read(store)})
