"""Small synthetic corpora and reference implementations of the corpus operators."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm import bpe

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ri to mu sa ne ki ho".split(),
    "ös": "ös berg ung sch lich keit zer".split(),
    "ую": "ую при сто ва ни ско ло".split(),
}


def prose(seed: int, n_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def table(rows: Iterable[Sequence]) -> pa.Table:
    """Build a documents table from (doc_id, text, lang, source) tuples; omitted fields are null."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(table(rows))


def make_data_dir(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, and duplicate texts, rows and IDs."""
    shared_line = prose(1, 30)
    long_text = "\n".join(prose(seed, 400) for seed in range(100, 200))
    return [
        *[
            (n, f"{prose(n, 50)}\n{shared_line}", "ka", f"s{n % 3}")
            for n in range(10, 40)
        ],
        *[(n, prose(n, 60, "ös"), "ös", "s0") for n in range(40, 70)],
        (1, None, None, None),
        (2, "", "ka", "s1"),
        (3, " \t\r\n\x0b\x0c", "ka", "s1"),
        (4, "12 + 34 = 46", "ka", ""),
        (5, long_text, "ka", "s2"),
        (6, f"{long_text} kari", "ka", None),
        *[(7, shared_line, "ka", "s2")] * 3,
        (7, prose(7, 40), None, "s0"),
        (None, shared_line.replace(" ", " \t "), "ka", "s0"),
        (None, prose(8, 40), "ka", "s0"),
        (-(2**62), f" {shared_line.upper()}\r\n{shared_line}\n", "ka", "s1"),
        (2**62, "ka\x00 \N{GRINNING FACE} ri\xa0to <|endoftext|>", "ka", "s1"),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names may collide or need quoting, each with its name as its value."""
    edge_case_names = ["_carried_0", "_range", "_row", "count", "with.dot", "two words"]
    return df.select(
        "*", *[F.lit(name).alias(name) for name in [*names, *edge_case_names]]
    )


def assert_conflicting_columns_preserved(result_df: DataFrame, *names: str) -> None:
    row = result_df.first()
    assert all(
        row[name] == name for name in [*names, "_carried_0", "count", "with.dot"]
    )


def run_sql(documents: pa.Table, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        return conn.register("documents", documents).sql(query).to_arrow_table()


def rank_file(name: str = bpe.DEFAULT_RANK_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def plain_encoding(name: str = bpe.DEFAULT_RANK_FILE) -> tiktoken.Encoding:
    ranks = bpe.read_ranks(rank_file(name))
    return tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_fingerprint(text: str | None, n: int = 4) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
