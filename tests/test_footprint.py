"""Test that operators keep shuffle volume and memory usage low. All texts are synthetic."""

import re
import threading
import tracemalloc
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocksieve import session
from stocksieve.operators import (
    classifier,
    constraints,
    corrections,
    joins,
    kernels,
    similarity,
    tfidf,
)
from stocksieve.operators.postings import (
    TileGrid,
    top_postings,
    top_postings_with_vectors,
)
from stocksieve.plans import quality
from stocksieve.session import materialize
from stocksieve.sources.store import Store
from stocksieve.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    final_plan,
    run_sql,
    settings,
    collect_sorted_tuples,
)


def make_vectors(spark, n_texts, text_sql):
    """Build TF-IDF vectors for ``n_texts`` texts, each derived from its ``id`` by ``text_sql``."""
    df = spark.range(n_texts).selectExpr("id AS row_id", f"{text_sql} AS text")
    texts = tfidf.tokenize(tfidf.deduplicate_texts(df), word_pairs=False)
    return materialize(
        tfidf.vectorize(
            texts, tfidf.compute_term_statistics(texts, F.col("n_texts") > 1)
        )
    )


def random_text_sql(seed, n_words, vocab_size):
    """Return SQL for a text of pseudorandom words, seeded by the SQL expression ``seed``."""
    word_sql = f"'palabra' || pmod(xxhash64({seed}, n), {vocab_size})"
    return f"array_join(transform(sequence(1, {n_words}), n -> {word_sql}), ' ')"


def make_master(spark, *texts):
    """Build one material per text, with IDs starting at 0 and the first word as the code."""
    rows = [(n, text, text.split()[0], None) for n, text in enumerate(texts)]
    schema = (
        "id bigint, description_final string, codigo string, description_hash string"
    )
    return spark.createDataFrame(rows, schema)


def make_duplicate_vectors(spark, n_pairs, n_words):
    """Build vectors where texts ``i`` and ``i + n_pairs`` share all words and no others overlap."""
    words_sql = random_text_sql(f"id % {n_pairs}", n_words, 10**12)
    return make_vectors(
        spark, 2 * n_pairs, f"{words_sql} || repeat('!', id div {n_pairs})"
    )


def record_calls(monkeypatch, module, name):
    """Spy on a function and return a list that records the arguments of each subsequent call."""
    calls, original = [], getattr(module, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return its result and the total bytes of the shuffle files it writes."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    before = list_shuffle_files()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = action()
    return result, sum(
        file.stat().st_size for file in list_shuffle_files() - before if file.exists()
    )


def test_singleton_sampled_keys_have_no_postings(spark):
    vectors = make_vectors(
        spark, 300, random_text_sql("id % 280", 12, 400) + " || repeat('!', id)"
    )
    postings = similarity.post_samples(vectors, 0.7)
    assert postings.groupBy("term").count().agg(F.min("count")).first()[0] == 2
    assert postings.filter("text_id % 280 < 20").count() == 40 * similarity.SAMPLED_KEYS


@pytest.mark.parametrize(("n_passive", "tiled"), [(0, False), (0, True), (25, True)])
def test_candidate_pairs_use_one_shuffle_and_are_unique(
    spark, monkeypatch, n_passive, tiled
):
    monkeypatch.setattr(similarity, "TILE_POSTINGS", 1)
    postings = similarity.post(
        make_vectors(spark, 40, "'tubo de acero' || repeat('!', id)"), 0.7
    )
    is_passive = F.col("text_id") < n_passive if n_passive else None
    pairs = similarity.generate_candidate_pairs(postings, 0.7, is_passive, tiled)
    assert len(re.findall(r"- Exchange hashpartitioning", final_plan(pairs))) == 1
    expected = [pair for pair in combinations(range(40), 2) if pair[1] >= n_passive]
    assert collect_sorted_tuples(pairs.drop("tile")) == expected


def test_long_running_step_cleans_up_earlier_shuffles(spark, monkeypatch):
    def get_shuffle_ids():
        statuses = (
            spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
        )
        return set(statuses.keys().mkString(" ").split())

    monkeypatch.setattr(session, "LONG_STEP_SECONDS", 4)
    before = get_shuffle_ids()
    df = spark.range(100).repartition(3)
    materialized_df = materialize(df)
    materialize(
        spark.range(1).selectExpr("java_method('java.lang.Thread', 'sleep', 9000L)")
    )
    assert get_shuffle_ids() <= before
    assert collect_sorted_tuples(materialized_df) == collect_sorted_tuples(df)


def test_unmatched_postings_are_pruned_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    old_df = spark.range(20_000).selectExpr(
        "id AS term", "id AS text_id", "1F AS rest", "0D AS floor"
    )
    new_df = old_df.filter("term % 20 = 0")
    tiled_df, _ = TileGrid(old_df, new_df, 100).tile(old_df, new_df)
    assert tiled_df.filter("term % 20 = 0").count() == 1000
    assert tiled_df.count() < 2000


def test_tile_search_covers_every_candidate_batch(monkeypatch):
    monkeypatch.setattr(kernels, "_CANDIDATES_PER_STEP", 3)
    posting = {"tile": 0, "terms": [7], "rest": 1.0, "floor": None}
    rows = [
        posting | {"text_id": n, "label": n, "weights": [n / 16]} for n in range(1, 11)
    ]
    rows.append(posting | {"text_id": 0, "label": 0, "weights": [1.0], "floor": 0.0})
    [matches] = kernels.search_tiles(pa.Table.from_pylist(rows).to_batches(), 1)
    assert matches["match_id"].to_pylist() == [3, 6, 9, 10]


def test_classifier_limits_rows_scored_per_task(spark, monkeypatch):
    monkeypatch.setattr(classifier, "ROWS_PER_TASK", 50)
    df = spark.range(2000).selectExpr("id AS row_id", "'pieza' || id % 5 AS text")
    model = materialize(
        classifier.learn(df.selectExpr("text", "string(row_id % 5) AS codigo"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions = materialize(classifier.predict(df, model))
    assert collect_sorted_tuples(predictions.drop("confidence")) == [
        (n, str(n % 5)) for n in range(2000)
    ]
    assert (
        predictions.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


def test_staged_materials_csv_is_compressed_and_complete(spark, awkward_dir, out_dir):
    staged_df = quality.catalog_staging(spark, awkward_dir, out_dir)
    store = Store(spark, out_dir)
    [export_dir] = store.folders("staged_materials_csv")
    assert {
        file.suffix for file in Path(export_dir.removeprefix("file:")).glob("part-*")
    } == {".gz"}
    new_materials = staged_df.filter("master_id IS NULL").drop("master_id")
    assert_same_rows(store.read("staged_materials_csv"), new_materials)


def test_rule_names_are_attached_after_validation(spark, awkward_dir):
    tables = {
        name: read_table(spark, awkward_dir, name) for name in constraints.MASTER_RULES
    }
    with settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = final_plan(constraints.find_master_violations(tables))
    generate_nodes = [line for line in plan.splitlines() if "Generate" in line]
    assert generate_nodes and not any(
        "material_characteristics.cvm_id" in line for line in generate_nodes
    )


def test_long_vectors_have_bounded_replication_and_cell_size(spark, monkeypatch):
    monkeypatch.setattr(similarity, "CELL_PAIRS", 50)
    monkeypatch.setattr(similarity, "STRIP_TERMS", 3000)
    vectors = make_vectors(spark, 60, random_text_sql("id", 200, 1000))
    id_pairs = (
        spark.range(60).toDF("left_id").crossJoin(spark.range(60).toDF("right_id"))
    )
    pairs = id_pairs.filter("left_id < right_id").withColumn(
        "tile", F.xxhash64(*id_pairs.columns)
    )
    assigned_pairs, n_pairs = similarity._place(pairs, vectors)
    replicas = assigned_pairs.select(
        "cell", F.explode(F.array(id_pairs.columns))
    ).distinct()
    cell_sizes = dict(replicas.groupBy("cell").count().collect()).values()
    assert max(cell_sizes) < 45 and sum(cell_sizes) <= 4 * 60
    assert n_pairs == 60 * 59 // 2

    strip_similarities = similarity.compute_similarities(pairs, vectors)
    monkeypatch.setattr(similarity, "LONG_TERMS", 1000)
    assert_same_rows(
        strip_similarities, similarity.compute_similarities(pairs, vectors)
    )


def test_pair_cosines_limits_peak_memory_for_long_left_vectors():
    long_vector = {"terms": [n << 20 for n in range(2000)], "weights": [0.5] * 2000}
    short_vector = {"text_id": 500, "terms": [0], "weights": [0.5]}
    vectors = pa.Table.from_pylist(
        [short_vector, *[long_vector | {"text_id": n} for n in range(500)]]
    )
    pairs = pa.table({"left_id": range(500), "right_id": [500] * 500})
    tracemalloc.start()
    try:
        result = kernels.pair_cosines(pairs, vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["similarity"].to_pylist() == [0.25] * 500
    assert peak_bytes < vectors.nbytes


def test_bigrams_are_generated_within_task():
    texts = pa.table(
        {"block": [0] * 3, "terms": ["? año té año té", "?", "? té"], "df": [1] * 3}
    )
    [sums] = kernels.sum_by_term(texts.to_batches())
    doc_freqs = dict(zip(sums["term"].to_pylist(), sums["df"].to_pylist(), strict=True))
    assert doc_freqs == {"?": 3, "año": 1, "té": 2, "año té": 1, "té año": 1}


def test_rows_needing_no_correction_or_review_are_not_shuffled(spark):
    payload_sql = "array_join(transform(sequence(1, 32), n -> md5(id || ' ' || n)), '') AS desc_larga"
    catalog = spark.range(2000).selectExpr(
        "id AS row_id", "'1' codigo", "'tubo' producto", payload_sql
    )
    decisions = catalog.selectExpr(
        "row_id",
        "if(row_id >= 1980, 'review', 'current') AS action",
        "'3' AS codigo_sugerido",
        "struct(codigo, producto) AS old",
        "struct(if(row_id < 20, '2', codigo) AS codigo, producto) AS new",
    )
    steps = corrections.apply, corrections.left_for_review
    (corrected_rows, review_rows), shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: [collect_sorted_tuples(step(catalog, decisions)) for step in steps],
    )
    rows = collect_sorted_tuples(catalog)
    assert corrected_rows == [
        (n, "2" if n < 20 else code, *rest) for n, code, *rest in rows
    ]
    assert review_rows == [(*row, "3") for row in rows if row[0] >= 1980]
    assert shuffle_bytes < 2000 * 1024 / 4


def test_bigrams_are_generated_after_shuffle(spark):
    df = spark.range(300).selectExpr(
        "id AS row_id", f"{random_text_sql('id', 200, 10**9)} AS text"
    )
    texts = tfidf.tokenize(tfidf.deduplicate_texts(df), word_pairs=True)
    term_stats = materialize(tfidf.compute_term_statistics(texts, F.lit(True)))
    assert collect_sorted_tuples(
        tfidf.vectorize(texts, term_stats).select(F.size("terms")).distinct()
    ) == [(399,)]
    marker_stats = term_stats.filter("df = 300")
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, tfidf.vectorize(texts, marker_stats).collect
    )
    assert shuffle_bytes < 300 * 200 * 12


def test_term_statistics_use_one_shuffle(spark):
    df = spark.range(100).selectExpr(
        "id AS row_id", "'tubo' || repeat('!', id) AS text"
    )
    texts = tfidf.tokenize(tfidf.deduplicate_texts(df).repartition(4), word_pairs=True)
    term_stats = tfidf.compute_term_statistics(texts, F.col("n_texts") > 1)
    plan = final_plan(term_stats)
    assert (
        len(re.findall(r"- Exchange hashpartitioning", plan)) == 1
        and "Join" not in plan
    )
    assert collect_sorted_tuples(term_stats.select("df").distinct()) == [(100,)]


def test_singleton_terms_are_weighted_when_omitted_from_statistics():
    block = pa.table(
        {"block": [0, 0], "text_id": [1, 2], "terms": [[0, 5, 6, 6], [0, 5, 7]]}
    )
    shared_terms = [
        {"term": term, "df": 2, "n_texts": 2, "matchable": True} for term in (0, 5)
    ]
    singleton_terms = [
        {"term": term, "df": 1, "n_texts": 1, "matchable": False} for term in (6, 7)
    ]
    vectors = kernels.build_vectors(
        block, pa.Table.from_pylist(shared_terms), others_lone=True
    )
    assert vectors == kernels.build_vectors(
        block, pa.Table.from_pylist(shared_terms + singleton_terms)
    )


def test_top_postings_are_selected_without_shuffling_vectors(spark, monkeypatch):
    postings = spark.range(900).selectExpr(
        "int(sqrt(id)) term", "id text_id", "array(id % 7) w"
    )
    score = F.get("w", 0)
    expected = collect_sorted_tuples(top_postings(postings, score, 5))
    result = top_postings_with_vectors(postings, score, 5)
    assert "hashpartitioning" not in final_plan(result)
    assert collect_sorted_tuples(result) == expected
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert (
        collect_sorted_tuples(top_postings_with_vectors(postings, score, 5)) == expected
    )


def test_near_duplicates_are_not_indexed_under_every_shared_term(spark):
    postings = similarity.post(make_duplicate_vectors(spark, 200, 20), 0.7)
    regular_postings, hot_postings = similarity.split_hot_terms(postings)
    assert hot_postings is None and regular_postings.count() < postings.count() / 5
    pairs = similarity.generate_candidate_pairs(regular_postings, 0.7, tiled=False)
    assert len(re.findall(r"- Exchange hashpartitioning", final_plan(pairs))) == 1
    assert collect_sorted_tuples(pairs.drop("tile")) == [
        (n, n + 200) for n in range(200)
    ]


def test_scoped_terms_are_replicated_to_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "BLOCK_BITS", 13)
    text_sql = "'tubo' || repeat('!', id) AS text"
    df = spark.range(1280).selectExpr("id AS row_id", "id % 20 AS shop", text_sql)
    texts = tfidf.tokenize(
        tfidf.deduplicate_texts(df, "shop"), word_pairs=True, scope=["shop"]
    )
    term_stats = tfidf.compute_term_statistics(texts, F.col("n_texts") > 1)
    assert collect_sorted_tuples(term_stats.select("df").distinct()) == [(64,)]
    assert term_stats.count() <= 3 * term_stats.select("term").distinct().count()
