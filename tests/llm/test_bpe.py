"""Test that BPE encoding matches tiktoken regardless of chunking and that decoding round-trips."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocksieve.llm import bpe, jobs
from tests.llm import corpus
from tests.support import final_plan, collect_sorted_tuples

PIECES = [*"   \n\t\r\x1c\x85\xa0 　'.,;。!é1²_中ẞ€\x00", "'s", "'ll", "the", "́"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join) | st.text(
    max_size=30
)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6), chunk_chars=st.integers(1, 50))
def test_chunking_preserves_token_ids(tokenizer, texts, chunk_chars):
    ids = tokenizer.encode_batch(pa.array(texts), chunk_chars)
    assert ids.to_pylist() == [
        corpus.plain_encoding().encode_ordinary(text) for text in texts
    ]
    assert tokenizer.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "text", ["word " * 50_000, "中文字。" * 50_000, "a\n\n" * 50_000], ids=len
)
def test_splits_long_texts_into_bounded_chunks(text):
    chunks = list(bpe.split_at_safe_boundaries(text, 1000))
    assert "".join(chunks) == text
    assert max(map(len, chunks)) < 1010


@pytest.mark.parametrize("unit", [" ", "\n", "a", "!", "7"])
def test_long_character_runs_round_trip(tokenizer, unit):
    text = f"x {unit * 1_200_000} y"
    ids = tokenizer.encode_batch(pa.array([text]))
    assert tokenizer.decode_batch(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir", "no_docs_dir"])
def test_digests_match_tiktoken(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = corpus.plain_encoding().encode_ordinary(text := row["text"] or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert Counter(
        collect_sorted_tuples(jobs.token_round_trip(spark, data_dir))
    ) == Counter(expected)


def test_decode_returns_raw_bytes_or_null_for_unknown_ids(spark, tokenizer):
    emoji = "\N{GRINNING FACE}"
    first_id, *_ = corpus.plain_encoding().encode_ordinary(emoji)
    id_lists = [[first_id], [], None, [first_id, None], [-1], [tokenizer.n_ids]]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    prefix, *others = [row[0] for row in df.select(tokenizer.decode("ids")).collect()]
    assert emoji.encode().startswith(prefix) and len(prefix) < len(emoji.encode())
    assert others == [b"", None, None, None, None]


def test_supports_custom_rank_file(spark):
    file_name = "byte_bpe_multi_50k.tiktoken"
    text = corpus.prose(1, 50, "ую")
    encoded_df = corpus.documents(spark, [(1, text)]).select(
        bpe.Tokenizer(spark, corpus.rank_file(file_name)).encode()
    )
    assert encoded_df.first()[0] == corpus.plain_encoding(file_name).encode_ordinary(
        text
    )


def test_round_trip_preserves_columns_with_one_udf_pass_and_no_shuffle(
    odd_docs, tokenizer
):
    result_df = bpe.encode_and_decode(
        corpus.with_conflicting_columns(odd_docs, "coded", "IDS"), tokenizer
    )
    corpus.assert_conflicting_columns_preserved(result_df, "coded")
    assert (
        dict(result_df.dtypes)["ids"] == "array<int>" and "IDS" not in result_df.columns
    )
    plan = final_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
