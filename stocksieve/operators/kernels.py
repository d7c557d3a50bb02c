"""Vectorised NumPy and Arrow kernels that run inside Spark tasks on groups of bounded size."""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of document frequency bands for terms. Each vector has one 64-bit mask per band.
BANDS = 8

# Round similarities so that ties do not depend on summation order.
DECIMALS = 10
# Added to squared norms so that floating-point error and rounding cannot make a bound too tight.
_BOUND_MARGIN = 1e-6
# Chunk sizes that bound memory usage per task.
_POSTINGS_PER_STEP = 64
_TERMS_PER_STEP = 512
_CANDIDATES_PER_STEP = 4096
_COLUMNS_PER_STEP = 1024
_PRODUCTS_PER_STEP = 1 << 16
_BYTES_PER_RUN = 1 << 26


def _column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce a partition's batches into tables of about ``_BYTES_PER_RUN`` to bound memory."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_RUN:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _SparseVectors:
    """Sparse vectors from Arrow lists, stored as flat arrays with a ``row`` index per element."""

    def __init__(self, table: pa.Table):
        self.sizes = pc.list_value_length(table["terms"]).to_numpy()
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        self.row = np.repeat(np.arange(len(table)), self.sizes)
        self.terms = pc.list_flatten(table["terms"]).to_numpy()
        self.weights = pc.list_flatten(table["weights"]).to_numpy()

    def elements(self, rows: np.ndarray) -> np.ndarray:
        """Return the flat indices of all elements of ``rows``, in the given row order."""
        sizes = self.sizes[rows]
        return np.repeat(self.offsets[rows + 1] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )

    def products(self, left: slice, right: slice) -> np.ndarray:
        """Return the matrix of dot products between two row ranges."""
        columns = np.unique(self.terms[self._span(left)])
        chunks = np.array_split(columns, len(columns) // _COLUMNS_PER_STEP + 1)
        return reduce(
            np.add, (self._dense(left, c) @ self._dense(right, c).T for c in chunks)
        )

    def _span(self, rows: slice) -> slice:
        return slice(self.offsets[rows.start], self.offsets[rows.stop])

    def _dense(self, rows: slice, columns: np.ndarray) -> np.ndarray:
        """Return ``rows`` as a dense matrix over the sorted terms in ``columns``."""
        span = self._span(rows)
        col_idx = np.searchsorted(columns[:-1], self.terms[span])
        is_match = columns[col_idx] == self.terms[span]
        matrix = np.zeros((rows.stop - rows.start, len(columns)))
        matrix[self.row[span][is_match] - rows.start, col_idx[is_match]] = self.weights[
            span
        ][is_match]
        return matrix


def _term_lists(texts: pa.Table) -> pa.ListArray:
    """Return ``terms`` as lists, tokenizing strings into a corpus marker, words and bigrams."""
    terms = texts["terms"].combine_chunks()
    if pa.types.is_list(terms.type):
        return terms
    word_lists = pc.split_pattern(terms, " ")
    words = word_lists.flatten()
    word_rows = pc.list_parent_indices(word_lists).to_numpy()
    bigram_ends = np.flatnonzero(
        np.arange(len(words)) - word_lists.offsets.to_numpy()[word_rows] >= 2
    )
    space = pa.scalar(" ", words.type)
    bigrams = pc.binary_join_element_wise(
        words.take(bigram_ends - 1), words.take(bigram_ends), space
    )
    term_rows = np.concatenate([word_rows, word_rows[bigram_ends]])
    order = np.argsort(term_rows, kind="stable")
    offsets = np.searchsorted(term_rows[order], np.arange(len(word_lists) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays([words, bigrams]).take(order)
    )


def _count_cells(
    term_lists: pa.ListArray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return term counts as sorted (row, column, count) arrays in sparse COO format.

    ``columns`` holds each list element's column index, or -1 to skip the element.
    """
    coords = pc.list_parent_indices(term_lists).to_numpy() << 32 | columns
    coords, counts = np.unique(coords[columns >= 0], return_counts=True)
    return coords >> 32, coords & 0xFFFFFFFF, counts


def sum_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the columns after (block, terms) by block and term, over texts containing the term."""
    for table in _coalesce_batches(batches):
        for block in table["block"].unique():
            texts = table.filter(pc.equal(table["block"], block))
            term_lists = _term_lists(texts)
            encoded = term_lists.flatten().dictionary_encode()
            row_idx, term_idx, _ = _count_cells(term_lists, encoded.indices.to_numpy())
            sums = {
                name: np.bincount(
                    term_idx, _column_to_numpy(texts, name)[row_idx]
                ).astype(np.int64)
                for name in table.column_names[2:]
            }
            terms = encoded.dictionary
            yield pa.record_batch(
                {"block": pa.repeat(block, len(terms)), "term": terms, **sums}
            )


class _TfidfMatrix(NamedTuple):
    """A block's TF-IDF matrix: one entry per text (``row``) and distinct term (``rank``)."""

    row: np.ndarray
    rank: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    bands: np.ndarray


def _compute_tfidf_weights(texts: pa.Table, statistics: pa.Table) -> _TfidfMatrix:
    """Compute L2-normalised TF-IDF weights, ordered by text, then by position in ``statistics``."""
    term_lists = _term_lists(texts)
    ranks = (
        pc.index_in(term_lists.flatten(), statistics["term"])
        .fill_null(-1)
        .to_numpy()
        .copy()
    )
    log_doc_freqs = np.log1p(_column_to_numpy(statistics, "df"))
    # Each text's first term is a marker whose document frequency is the corpus size.
    marker_idx = term_lists.offsets.to_numpy()[:-1]
    log_corpus_sizes = np.append(log_doc_freqs, 0)[ranks[marker_idx]]
    ranks[marker_idx] = -1
    row_idx, rank, counts = _count_cells(term_lists, ranks)

    log_corpus_size = log_corpus_sizes[row_idx]
    log_doc_freq = log_doc_freqs[rank]
    weights = counts * (log_corpus_size - log_doc_freq + 1)
    weights /= np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
    bands = (BANDS * log_doc_freq / (log_corpus_size + 0.01)).astype(np.int8)
    return _TfidfMatrix(row_idx, rank, counts, weights, bands)


def list_weights(texts: pa.Table, statistics: pa.Table) -> pa.Table:
    """Return a block's TF-IDF weights as (text_id, term, term_count, df, weight) rows."""
    matrix = _compute_tfidf_weights(texts, statistics)
    return pa.table(
        {
            "text_id": texts["text_id"].take(matrix.row),
            "term": statistics["term"].take(matrix.rank),
            "term_count": matrix.counts,
            "df": statistics["df"].take(matrix.rank),
            "weight": matrix.weights,
        }
    )


def _add_singleton_terms(texts: pa.Table, statistics: pa.Table) -> pa.Table:
    """Add terms missing from ``statistics`` as unmatchable, with a document frequency of 1."""
    terms = pc.list_flatten(texts["terms"])
    singletons = terms.filter(pc.invert(pc.is_in(terms, statistics["term"]))).unique()
    ones = np.ones(len(singletons), np.int64)
    singleton_stats = pa.table(
        {"term": singletons, "df": ones, "n_texts": ones, "matchable": ones == 0}
    )
    existing_stats = statistics.select(singleton_stats.column_names).cast(
        singleton_stats.schema
    )
    return pa.concat_tables([existing_stats, singleton_stats])


def build_vectors(
    texts: pa.Table, statistics: pa.Table, *, others_lone: bool = False
) -> pa.Table:
    """Convert a block's term lists to the vectors described in ``tfidf.vectorize``."""
    if others_lone:
        statistics = _add_singleton_terms(texts, statistics)
    statistics = statistics.sort_by([("n_texts", "ascending"), ("term", "ascending")])
    matrix = _compute_tfidf_weights(texts, statistics)
    is_matchable = _column_to_numpy(statistics, "matchable")[matrix.rank]
    row_idx = matrix.row[is_matchable]
    weights = matrix.weights[is_matchable]
    terms = _column_to_numpy(statistics, "term")[matrix.rank[is_matchable]]
    sq_weights = weights**2

    offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    prefix_sums = np.concatenate([[0], np.cumsum(sq_weights)])
    suffix_norms = np.sqrt(
        prefix_sums[offsets[row_idx + 1]] - prefix_sums[:-1] + _BOUND_MARGIN
    ).astype(np.float32)

    columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in [
            ("terms", terms),
            ("weights", weights),
            ("rests", suffix_norms),
        ]
    }
    bits = (row_idx * BANDS + matrix.bands[is_matchable]) * 64 + (terms & 63)
    vectors = texts.drop_columns(["block", "terms"])
    for name, values in (
        columns | _compute_signatures(len(texts), bits, sq_weights)
    ).items():
        vectors = vectors.append_column(name, values)
    return vectors


def _compute_signatures(
    n_texts: int, bits: np.ndarray, sq_weights: np.ndarray
) -> dict[str, pa.Array]:
    """Compute text signatures from each term's bit position across all masks and squared weight.

    Any slope gives a valid bound because a bit's weight above the slope is added to ``excess``.
    Using the band mean keeps the bound tight even when a few terms dominate the weights.
    """
    bits, term_to_bit = np.unique(bits, return_inverse=True)
    band = bits // 64
    bit_weights = np.bincount(term_to_bit, sq_weights)
    n_bands = n_texts * BANDS
    masks = np.zeros(n_bands, np.int64)
    np.bitwise_or.at(masks, band, 1 << (bits % 64))
    slopes = np.bincount(band, bit_weights / np.bincount(band)[band], n_bands).astype(
        np.float32
    )
    excess = np.bincount(
        band // BANDS, np.maximum(bit_weights - slopes[band], 0), n_texts
    )
    offsets = np.arange(n_texts + 1) * BANDS
    return {
        "masks": pa.ListArray.from_arrays(offsets, masks),
        "slopes": pa.ListArray.from_arrays(offsets, slopes),
        "excess": pa.array(excess + _BOUND_MARGIN),
    }


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> 29)) * np.uint64(0xBF58476D1CE4E5B9)


def sample_keys(
    batches: Iterator[pa.RecordBatch], n_keys: int, draws_per_key: int
) -> Iterator[pa.RecordBatch]:
    """Replace each non-empty vector with LSH ``keys``, each a hash of several sampled terms.

    Uses weighted MinHash (Moulton and Jiang 2018). Each draw hashes every term to an exponential
    variate, divides it by the term's squared weight and picks the term with the lowest score, so
    similar vectors often sample the same term. ``holders`` stores the number of texts in the batch
    with each key at the key's first occurrence, and 0 elsewhere.
    """
    low_mask = np.uint64(0xFFFFFFFF)
    for batch in batches:
        vectors = _SparseVectors(batch)
        terms, term_idx = np.unique(vectors.terms.view(np.uint64), return_inverse=True)
        inv_sq_weights = vectors.weights**-2
        term_ids = terms[term_idx] & low_mask
        keys = np.tile(np.arange(n_keys, dtype=np.uint64), (len(batch), 1))
        for draw, salt in enumerate(
            _mix_hash(np.arange(n_keys * draws_per_key, dtype=np.uint64))
        ):
            variates = -np.log((_mix_hash(terms + salt) >> 12 | 1) / 2.0**52)
            packed_scores = (variates[term_idx] * inv_sq_weights).view(
                np.uint64
            ) & ~low_mask | term_ids
            sampled_terms = (
                np.minimum.reduceat(packed_scores, vectors.offsets[:-1]) & low_mask
            )
            keys[:, draw % n_keys] = _mix_hash(keys[:, draw % n_keys]) + sampled_terms
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        key_counts = np.zeros(keys.size, np.int32)
        key_counts[first_idx] = counts
        keyed = batch.drop_columns(["terms", "weights"])
        offsets = np.arange(len(batch) + 1) * n_keys
        for name, values in [
            ("keys", keys.ravel().view(np.int64)),
            ("holders", key_counts),
        ]:
            keyed = keyed.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield keyed


def pair_cosines(pairs: pa.Table, ends: pa.Table) -> pa.Table:
    """Add the cosine similarity of each (left_id, right_id) pair.

    ``ends`` must contain the vectors for both sides of every pair.
    """
    pairs, ids = pairs.sort_by("left_id"), ends["text_id"]
    left, right = (
        pc.index_in(pairs[id_col], ids).to_numpy() for id_col in ("left_id", "right_id")
    )
    vectors = _SparseVectors(ends)

    # Look up each term of a pair's right vector in its left vector.
    dot_products = np.zeros(len(pairs))
    new_left_sizes = np.where(np.diff(left, prepend=-1), vectors.sizes[left], 0)
    chunk_ids = np.cumsum(new_left_sizes + vectors.sizes[right]) // _PRODUCTS_PER_STEP
    for chunk in np.split(
        np.arange(len(pairs)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        left_elements = vectors.elements(np.unique(left[chunk]))
        right_elements = vectors.elements(right[chunk])
        pair_idx = np.repeat(np.arange(len(chunk)), vectors.sizes[right[chunk]])
        # Terms are 64-bit hashes, so XOR with the row index gives a key per (left vector, term).
        keys = pa.array(vectors.terms[left_elements] ^ vectors.row[left_elements])
        match_idx = pc.index_in(
            vectors.terms[right_elements] ^ left[chunk][pair_idx], keys
        ).fill_null(-1)
        products = (
            vectors.weights[right_elements]
            * np.append(vectors.weights[left_elements], 0)[match_idx.to_numpy()]
        )
        dot_products[chunk] = np.bincount(pair_idx, products, len(chunk))
    return pairs.append_column("similarity", [dot_products.round(DECIMALS)])


def search_tiles(
    batches: Iterator[pa.RecordBatch], top_k: int
) -> Iterator[pa.RecordBatch]:
    """Find each query's ``top_k`` labels within its tile. The partition must be sorted by tile.

    Queries are the postings with a ``floor`` (minimum similarity); matches below it are dropped.
    """
    pending = None
    for batch in batches:
        postings = pa.Table.from_batches([batch])
        if pending is not None:
            postings = pa.concat_tables([pending, postings])
        tiles = _column_to_numpy(postings, "tile")
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield from _search_top_k(postings.slice(0, last_tile_start), top_k)
        pending = postings.slice(last_tile_start)
    if pending is not None:
        yield from _search_top_k(pending, top_k)


def _sort_postings(postings: pa.Table) -> pa.Table:
    """Group complete tiles and sort each group: candidates, then queries, by ascending ``reach``.

    Small tiles share a tile group (``lot``) to reduce the number of iterations.
    """
    tiles, thresholds, suffix_norms = (
        _column_to_numpy(postings, name) for name in ("tile", "floor", "rest")
    )
    is_query = ~np.isnan(thresholds)
    sort_keys = {
        "lot": np.searchsorted(tiles, tiles) // _POSTINGS_PER_STEP,
        "asks": is_query,
        # A candidate's suffix norm must be at least the query's threshold / suffix norm.
        # Negate both so that qualifying candidates come first in an ascending sort.
        "reach": -np.where(is_query, thresholds / suffix_norms, suffix_norms),
    }
    for name, values in sort_keys.items():
        postings = postings.append_column(name, [values])
    # Break all ties so that task retries produce identical rows.
    return postings.sort_by(
        [(name, "ascending") for name in (*sort_keys, "text_id", "tile")]
    )


def _iter_block_slices(
    postings: pa.Table, offsets: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """Yield (query, candidate) row slices to multiply per tile group, pruned by suffix norm."""
    tile_groups, bounds, is_query = (
        _column_to_numpy(postings, name) for name in ("lot", "reach", "asks")
    )
    for group_start, group_end in pairwise(
        [0, *np.flatnonzero(np.diff(tile_groups)) + 1, len(tile_groups)]
    ):
        start = first_query = group_end - np.count_nonzero(
            is_query[group_start:group_end]
        )
        while start < group_end:
            stop = min(
                np.searchsorted(offsets, offsets[start] + _TERMS_PER_STEP), group_end
            )
            n_candidates = np.searchsorted(
                bounds[group_start:first_query], bounds[stop - 1], side="right"
            )
            for low, high in pairwise(
                [*range(0, n_candidates, _CANDIDATES_PER_STEP), n_candidates]
            ):
                yield slice(start, stop), slice(group_start + low, group_start + high)
            start = stop


def _search_top_k(postings: pa.Table, top_k: int) -> Iterator[pa.RecordBatch]:
    """Find the ``top_k`` labels for each query. ``postings`` must contain complete tiles."""
    postings = _sort_postings(postings)
    ids, labels, thresholds = (
        _column_to_numpy(postings, name) for name in ("text_id", "label", "floor")
    )
    tiles = _column_to_numpy(postings, "tile")
    vectors = _SparseVectors(postings)

    matches = []
    for queries, candidates in _iter_block_slices(postings, vectors.offsets):
        # Sort candidates by id so that argmax breaks ties by lowest id.
        id_order = np.argsort(ids[candidates])
        cosines = vectors.products(queries, candidates).take(id_order, axis=1)
        cosines.round(DECIMALS, out=cosines)
        candidate_idx = candidates.start + id_order
        # Tile grouping depends on the partitioning, so mask out cross-tile similarities.
        if np.ptp(tiles[candidates.start : queries.stop].view(np.uint64)):
            cosines[tiles[queries, None] != tiles[candidate_idx]] = -1
        for rank in range(top_k):
            best_idx = candidate_idx[cosines.argmax(axis=1)]
            matches.append(
                (np.arange(queries.start, queries.stop), best_idx, cosines.max(axis=1))
            )
            if rank + 1 < top_k:
                cosines[labels[best_idx, None] == labels[candidate_idx]] = -1
    if matches:
        query_idx, match_idx, similarity = map(
            np.concatenate, zip(*matches, strict=True)
        )
        yield pa.record_batch(
            [ids[query_idx], ids[match_idx], labels[match_idx], similarity],
            names=["text_id", "match_id", "label", "similarity"],
        ).filter((similarity > 0) & (similarity >= thresholds[query_idx]))


def local_roots(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map nodes to their component roots within each bounded chunk of a partition's edges."""
    return (_find_component_roots(edges, seed) for edges in _coalesce_batches(batches))


def _find_component_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Run vectorised union-find: link each root to its smallest neighbour, then compress paths."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    # Multiplying by an odd number permutes the 64-bit ids, in the same way in every task.
    permuted_ids = endpoints * (np.random.default_rng(seed).integers(1 << 62) | 1)
    _, first_idx, ranks = np.unique(
        permuted_ids, return_index=True, return_inverse=True
    )
    left, right = ranks.reshape(2, -1)
    parent = np.arange(len(first_idx))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    nodes = endpoints[first_idx]
    return pa.record_batch([nodes, nodes[parent]], names=["node", "root"])
