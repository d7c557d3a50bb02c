"""Arrow kernels match pure-Python reference implementations regardless of input chunking."""

from collections import Counter
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocksieve.operators import kernels

SMALL_STEP_PATCH = mock.patch.multiple(
    kernels,
    _POSTINGS_PER_STEP=3,
    _TERMS_PER_STEP=4,
    _COLUMNS_PER_STEP=2,
    _PRODUCTS_PER_STEP=5,
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)

# Term IDs are widely spaced, like hashes. Using only two weights, both exactly representable in
# floating point, makes ties frequent.
VECTOR = st.dictionaries(
    st.integers(-4, 4).map(lambda n: n << 40),
    st.sampled_from([0.125, 0.25]),
    min_size=1,
)
VECTORS = st.lists(VECTOR, min_size=1, max_size=9)


def dot(left, right):
    return sum(weight * right.get(term, 0) for term, weight in left.items())


def as_row(text_id, vector):
    return {"text_id": text_id, "terms": list(vector), "weights": list(vector.values())}


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from([1, 2, 3, 65, 66, 129, -63]), min_size=1), min_size=2
    )
)
def test_vectors_have_unit_norm_and_signatures_give_upper_bound(texts):
    term_lists = [[0, *terms] for terms in texts]
    doc_freqs = Counter(term for terms in term_lists for term in set(terms))
    term_stats = [
        {"term": term, "df": doc_freq, "n_texts": doc_freq, "matchable": True}
        for term, doc_freq in doc_freqs.items()
    ]
    block = pa.table(
        {"block": [0] * len(texts), "text_id": range(len(texts)), "terms": term_lists}
    )
    left, right, *_ = kernels.build_vectors(
        block, pa.Table.from_pylist(term_stats)
    ).to_pylist()

    squares = {
        term: weight**2
        for term, weight in zip(left["terms"], left["weights"], strict=True)
    }
    assert sum(squares.values()) == pytest.approx(1)
    bands = zip(left["masks"], right["masks"], left["slopes"], strict=True)
    upper_bound = left["excess"] + sum(
        (a & b).bit_count() * slope for a, b, slope in bands
    )
    assert sum(squares.get(term, 0) for term in right["terms"]) <= upper_bound


@HYPOTHESIS_SETTINGS
@given(VECTORS)
def test_pair_cosines_match_dot_products(vectors):
    rows = [as_row(*entry) for entry in enumerate(vectors)]
    pairs = [
        {"left_id": a, "right_id": b} for b in range(len(vectors)) for a in range(b + 1)
    ]
    with SMALL_STEP_PATCH:
        result = kernels.pair_cosines(
            pa.Table.from_pylist(pairs), pa.Table.from_pylist(rows[::-1])
        )
    assert len(result) == len(pairs)
    for pair in result.to_pylist():
        assert pair["similarity"] == dot(
            vectors[pair["left_id"]], vectors[pair["right_id"]]
        )


@HYPOTHESIS_SETTINGS
@given(VECTORS, VECTORS, st.integers(1, 20))
def test_search_tiles_output_includes_best_match(queries, candidates, batch_size):
    postings = [
        as_row(text_id, vector)
        | {"tile": term, "label": text_id, "rest": 1.0, "floor": floor}
        for vectors, floor in ((queries, 0.0), (candidates, None))
        for text_id, vector in enumerate(vectors)
        for term in vector
    ]
    batches = pa.Table.from_pylist(postings).sort_by("tile").to_batches(batch_size)
    with SMALL_STEP_PATCH:
        matches = [
            row
            for batch in kernels.search_tiles(batches, 1)
            for row in batch.to_pylist()
        ]
    for text_id, query in enumerate(queries):
        actual = [
            (-r["similarity"], r["match_id"])
            for r in matches
            if r["text_id"] == text_id
        ]
        expected = [
            (-dot(query, vec), n) for n, vec in enumerate(candidates) if dot(query, vec)
        ]
        assert min(actual, default=None) == min(expected, default=None)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1),
    st.integers(0),
)
def test_connected_nodes_share_root_within_component(edges, seed):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))

    table = pa.Table.from_pylist(
        [{"node": left, "neighbour": right} for left, right in edges]
    )
    [result] = kernels.local_roots(table.to_batches(3), seed)
    roots = dict(zip(*result.to_pydict().values(), strict=True))
    assert roots.keys() == components.keys()
    for node, members in components.items():
        assert {roots[member] for member in members} == {roots[node]} <= members
