"""Jobs that run each corpus operator with default settings on a full table in a data directory.

Each job returns one row per input row or written sequence, with digests in place of texts and
token ids. Call the underlying operators to get the texts, token ids and files themselves.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    sharding,
    simhash,
    training_order,
)
from stocksieve.llm.frames import text_or_empty
from stocksieve.session import new_temp_path, spread
from stocksieve.sources.tables import read_table


def _read_documents(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    return read_table(
        spark, data_dir, "documents", ["doc_id", "text", *required_columns]
    )


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(_read_documents(spark, data_dir), "doc_id")


def token_digests() -> dict[str, Column]:
    """Return SHA-256 columns for ``ids`` (as space-separated decimals) and ``decoded`` bytes."""
    return {
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = spread(
        read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), "page_id"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    articles = html_extraction.extract_main_text(pages)
    return articles.select(
        "page_id", "url", "text", n_chars, "content_path", "by_consensus"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a mix that downsamples large sources; unselected documents get a null position."""
    docs = _read_documents(spark, data_dir, "source").select("doc_id", "source")
    scheduled = mixing.schedule(docs, mixing.tempered_weights(docs))
    return scheduled.withColumn("selected", F.isnotnull("position"))


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of the token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer(spark, rank_file)
    tokenized = bpe.encode_and_decode(
        _read_repartitioned_documents(spark, data_dir), tokenizer
    )
    return tokenized.withColumns(token_digests()).select(
        "doc_id", "n_tokens", *token_digests()
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents, and hash the remaining text."""
    cleaned = line_dedup.remove_common_lines(_read_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = F.crc32(text_or_empty("doc_id")) % 4 == 2
    models = language_id.train(
        _read_documents(spark, data_dir, "lang").filter(~held_out)
    )
    docs = _read_repartitioned_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    return language_id.identify_languages(docs, models).drop("text")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by connected components of similar SimHash fingerprints."""
    groups = simhash.group_near_duplicates(
        _read_repartitioned_documents(spark, data_dir)
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Write all texts as shuffled binary sequences, and return a manifest with one row per slot."""
    layout = training_order.write_training_order(
        _read_documents(spark, data_dir),
        out_dir or new_temp_path(spark),
        bpe.Tokenizer(spark, rank_file),
        stored=True,
    )
    records = training_order.read_records(spark, layout)
    digests = records.withColumn("record_sha256", F.sha2("record", 256)).drop("record")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "doc_id")))
    contents = (
        training_order.read_spans(spark, layout)
        .groupBy("slot", "sequence")
        .agg(
            F.sum("n_tokens").alias("n_tokens"), sorted_spans["doc_id"].alias("doc_ids")
        )
    )
    return digests.join(contents.hint("merge"), "slot")


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Write the documents to shards balanced by byte size, and return a shard manifest."""
    docs = _read_documents(spark, data_dir)
    return sharding.write_shards(
        docs, out_dir or new_temp_path(spark), n_shards
    ).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact duplicates and identify the document to keep in each group."""
    return exact_dedup.flag_exact_duplicates(_read_documents(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.NeighbourSearch(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0)
    ).nearest(k)
