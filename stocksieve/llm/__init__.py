"""Operators that turn raw pages and documents into training data for language models.

Cleaning
    ``html_extraction`` (with ``html_page``) extracts the main content of web pages and
    ``language_id`` (with ``kneser_ney``) detects languages. ``exact_dedup``, ``simhash`` and
    ``line_dedup`` remove exact duplicates, near duplicates and boilerplate lines.
Output
    ``mixing`` interleaves sources, ``bpe`` encodes text as token ids, ``training_order`` writes
    shuffled binary sequences and ``sharding`` writes documents to evenly sized shards.
Search
    ``neighbours`` (with ``stable_hashing``) runs nearest-neighbour search over embeddings.

``jobs`` applies each operator to a data directory, and ``python -m stocksieve.llm`` runs the jobs.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
