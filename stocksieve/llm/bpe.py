"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

A *safe boundary* is the position just before the last whitespace character preceding a word. The
split pattern never matches across it and handles each side independently, so splitting there does
not change the token ids. Long texts are chunked at safe boundaries to bound memory, and chunks are
split into words so that tiktoken encodes each distinct word only once.

Null texts count as empty and produce no ids. Invalid UTF-8 is replaced with U+FFFD. Special token
strings are encoded as ordinary text. Rows are processed independently, without a shuffle.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm.batches import (
    bounded_slices,
    sizes_to_offsets,
    sizes_of,
    make_sliced_udf,
)
from stocksieve.llm.frames import PassthroughColumns, to_valid_utf8

# The pre-tokenization pattern that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

CHUNK_CHARS = 1 << 16
# Larger slices contain more repeated words, so they deduplicate better.
SLICE_BYTES = 1 << 22

# Whitespace and non-whitespace as the split pattern defines them. Python also counts four control
# characters as whitespace.
_BLANK, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# The pattern's lookahead only separates the last character from a longer whitespace run. Splitting
# there in advance makes the lookahead unnecessary, which is faster and needs no backtracking stack.
_BEFORE_LAST_WHITESPACE = re.compile(f"{_BLANK}(?={_BLANK}{_INK})")
_NO_LOOKAHEAD_PATTERN = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
# Splitting between an alphanumeric and punctuation is also safe, and covers scripts without spaces.
_SAFE_BOUNDARY = re.compile(rf"(?={_BLANK}{_INK})|(?<=[^\W_])(?=[.,;。、，])")
# Lookup table of the UTF-8 leading bytes that cannot start a whitespace character.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)


def read_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, by default the one in ``$TOKENIZER_DIR``."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    entries = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def split_at_safe_boundaries(
    text: str, chunk_chars: int = CHUNK_CHARS
) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _split_long_whitespace(text: str) -> Iterator[str]:
    split_points = (match.end() for match in _BEFORE_LAST_WHITESPACE.finditer(text))
    return (text[start:stop] for start, stop in pairwise([0, *split_points, len(text)]))


def _split_words(chunks: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split before each word's leading space. Returns the words and per-chunk word offsets."""
    data = np.frombuffer(b"".join(chunks), np.uint8)
    chunk_offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = _STARTS_WORD[data[space_indices + 1]]
    is_boundary[chunk_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *buffers
    ), offsets.searchsorted(chunk_offsets)


class Tokenizer:
    """BPE tokenizer whose rank file is read once on the driver and broadcast to the executors.

    The ``*_batch`` methods operate on Arrow arrays within a task; the others on Spark columns.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        ranks = read_ranks(rank_file)
        encoding = tiktoken.Encoding(
            "local",
            pat_str=_NO_LOOKAHEAD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.n_ids = encoding.n_vocab
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(map(tokens_by_id.get, range(self.n_ids)), pa.binary())
        self._shared = spark.sparkContext.broadcast((encoding, tokens))

    def encode(self, text_col: str = "text") -> Column:
        """Encode ``text_col`` as an array of token ids."""
        return _apply_text_udf(self.encode_batch, "array<int>", text_col)

    def count(self, text_col: str = "text") -> Column:
        """Count the tokens in ``text_col``."""
        return _apply_text_udf(
            lambda texts: self.encode_batch(texts).value_lengths(), "int", text_col
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to raw bytes, which may contain partial characters.

        Returns null if the array is null or contains a null or unknown id.
        """
        return make_sliced_udf(self.decode_batch, "binary")(ids)

    def round_trip(self, text_col: str = "text") -> Column:
        """Encode and decode ``text_col`` in a single UDF, returning an (ids, decoded) struct."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "decoded"]
            )

        return _apply_text_udf(
            round_trip_batch, "struct<ids: array<int>, decoded: binary>", text_col
        )

    def encode_batch(
        self, texts: pa.Array, chunk_chars: int = CHUNK_CHARS
    ) -> pa.ListArray:
        """Encode a non-empty batch of non-null texts as token ids."""
        chunked_texts = [
            [chunk.encode() for chunk in split_at_safe_boundaries(text, chunk_chars)]
            for text in texts.to_pylist()
        ]
        chunks = [chunk for text in chunked_texts for chunk in text]
        slices = bounded_slices(np.array([len(chunk) for chunk in chunks]), SLICE_BYTES)
        encoded = pa.concat_arrays(
            [self._encode_chunks(chunks[span]) for span in slices]
        )
        return _concat_lists(
            encoded, sizes_to_offsets([len(text) for text in chunked_texts])
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        _, tokens = self._shared.value
        flat_ids = ids.flatten()
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.n_ids))
        token_bytes = tokens.take(pc.if_else(in_vocab, flat_ids, None))
        lists = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes_of(ids)), token_bytes, mask=ids.is_null()
        )
        return pc.binary_join(lists, b"")

    def _encode_chunks(self, chunks: list[bytes]) -> pa.ListArray:
        words, chunk_offsets = _split_words(chunks)
        dict_array = words.dictionary_encode()
        return _concat_lists(
            self._encode_words(dict_array.dictionary).take(dict_array.indices),
            chunk_offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids.

        A word that starts at a safe boundary can share a tiktoken call with any preceding word.
        """
        encoding, tokens = self._shared.value
        offsets = sizes_to_offsets(sizes_of(words))
        data = words.buffers()[2].to_pybytes()[: offsets[-1]] if len(words) else b""
        padded = np.frombuffer(data + b" ", np.uint8)
        starts = offsets[:-1]
        is_safe = (padded[starts] == ord(" ")) & _STARTS_WORD[padded[starts + 1]]
        call_offsets = np.union1d(
            starts[~is_safe | (np.diff(offsets) < 2)], [0, offsets[-1]]
        )
        encoded = [
            encoding.encode_to_numpy(text, disallowed_special=())
            for start, stop in pairwise(call_offsets.tolist())
            for text in _split_long_whitespace(data[start:stop].decode())
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded]).astype(np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes_of(tokens)[ids]).searchsorted(offsets), ids
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str
) -> Column:
    return make_sliced_udf(func, return_type, SLICE_BYTES)(to_valid_utf8(text_col))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the columns ``ids``, ``n_tokens`` and ``decoded`` (the ids decoded back to bytes).

    All rows are preserved, including duplicates. Existing columns with these names are replaced.
    """
    passthrough = PassthroughColumns(docs, coded=tokenizer.round_trip())
    df = passthrough.rows.select("*", "coded.*").withColumn(
        "n_tokens", F.size("ids").cast("long")
    )
    return passthrough.restore(df, "ids", "n_tokens", "decoded")
