"""Corpus pipeline: language filtering, exact and near deduplication, mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes all of ``docs``. All stages but the last pass
their input columns through unchanged, regardless of column names. Every stage handles nulls in any
column, texts of any length, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stocksieve.llm import bpe, exact_dedup, jobs, language_id, mixing, simhash
from stocksieve.session import new_temp_path
from stocksieve.sources import files
from stocksieve.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled languages and drop texts that match none or contain no letters."""
    return language_id.drop_rejected(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null counts as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHashes within Hamming distance 4."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources and downsample overrepresented ones. Null counts as its own source."""
    return mixing.mix(docs, mixing.tempered_weights(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and round-trip digests. Null counts as empty."""
    encoded_df = bpe.encode_and_decode(docs, bpe.Tokenizer(spark))
    return encoded_df.withColumns(jobs.token_digests()).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to ``out_dir``/<stage>."""
    out_dir = out_dir or new_temp_path(spark)
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"])
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(files.escape_glob(f"{out_dir}/{name}"))
    return docs
