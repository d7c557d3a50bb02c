"""Test Kneser-Ney character models, held-out accuracy and rejection of unknown languages."""

import math
import random
import string
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocksieve.llm import jobs, kneser_ney, language_id
from tests.llm import corpus
from tests.support import final_plan, collect_sorted_tuples


def reference_ngrams(text: str, order: int) -> list[str]:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = " " * (order - 1) + "".join(f"{word} " for word in words)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_probability(gram: str, counts: Counter) -> float:
    if not gram:
        return kneser_ney.UNIFORM_PROBABILITY
    backoff_prob = reference_probability(gram[1:], Counter(seen[1:] for seen in counts))
    context_counts = [count for seen, count in counts.items() if seen[:-1] == gram[:-1]]
    n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not context_counts:
        return backoff_prob
    return (
        max(counts[gram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def models(spark) -> language_id.LanguageModels:
    rows = [
        (n, corpus.prose(n, 3 + n % 60, lang), lang)
        for lang in ("ka", "ös")
        for n in range(300)
    ]
    return language_id.train(corpus.documents(spark, rows), docs_per_language=200)


def test_cross_entropies_match_recursive_reference(spark):
    training_texts = [corpus.prose(seed, 20, "ös") for seed in range(5)]
    docs_df = corpus.documents(spark, [(0, text, "ös") for text in training_texts])
    model = kneser_ney.to_model_arrays(
        kneser_ney.estimate_ngram_model(docs_df, 4, 999).toArrow(), 4
    )
    counts = Counter(
        gram for text in training_texts for gram in reference_ngrams(text, 4)
    )
    texts = [
        corpus.prose(9, 9, "ös").upper(),
        " 12 Zer--berg! ",
        "x",
        corpus.prose(1, 5, "ую"),
    ]
    entropies, lengths = kneser_ney.cross_entropies(pa.array(texts), [model], 4)
    for text, (entropy,), length in zip(texts, entropies, lengths, strict=True):
        losses = [
            -math.log2(reference_probability(gram, counts))
            for gram in reference_ngrams(text, 4)
        ]
        assert (length, entropy) == (
            len(losses),
            pytest.approx(sum(losses) / len(losses)),
        )


def test_model_respects_ngram_limit(spark):
    docs_df = corpus.documents(
        spark, [(n, corpus.prose(n, 200), "ka") for n in range(5)]
    )
    assert (
        80
        < kneser_ney.estimate_ngram_model(docs_df, 5, 100)
        .filter("length(gram) = 5")
        .count()
        <= 100
    )


def test_pruning_preserves_estimates_and_moves_pruned_mass_to_backoff(spark):
    docs_df = corpus.documents(
        spark, [(n, corpus.prose(n, 200), "ka") for n in range(5)]
    )
    unpruned, pruned = (
        kneser_ney.estimate_ngram_model(docs_df, 5, size).collect()
        for size in (99_999, 10)
    )
    masses = {row.gram: row.mass for row in unpruned}
    mass_by_context = Counter()
    n_unigrams = [
        sum(len(row.gram) == 1 for row in model) for model in (unpruned, pruned)
    ]
    assert (n_unigrams[1], sum(row.mass != masses[row.gram] for row in pruned)) == (
        n_unigrams[0],
        0,
    )
    assert n_unigrams[1] < len(pruned) <= n_unigrams[1] + 4 * 10
    for row in pruned:
        mass_by_context[row.gram[:-1]] += row.mass
    assert all(
        mass_by_context[row.gram[:-1]] + row.backoff == pytest.approx(1)
        for row in pruned
    )


def test_rejects_only_unknown_languages(spark, models):
    known = [
        (0, corpus.prose(-n, 5 + n, lang), lang)
        for lang in ("ka", "ös")
        for n in range(99)
    ]
    # Random letters simulate a language that is absent from the training data.
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + "    ", k=300))
    unknown_texts = (
        corpus.prose(1, 40, "ую"),
        noise,
        "nothing like this was ever learned",
    )
    unknown = [(1, text) for text in unknown_texts]
    rows = language_id.identify_languages(
        corpus.documents(spark, known + unknown), models
    ).collect()
    assert all(row.rejected == bool(row.doc_id) == (row.score < 0.5) for row in rows)
    assert all(row.lang_pred == (row.lang or row.lang_pred) != "und" for row in rows)


def test_accepts_mixed_known_languages_and_typos(spark, models):
    mixed = [
        f"{corpus.prose(n, 150)}\n{corpus.prose(n, 40 * n, 'ös')}" for n in range(1, 6)
    ]
    # Short texts with an injected typo.
    mistyped = [f"{corpus.prose(n, 2)}q {corpus.prose(-n, 2)}" for n in range(1, 20)]
    half_unknown = f"{corpus.prose(1, 150)}\n{corpus.prose(1, 150, 'ую')}"
    docs_df = corpus.documents(
        spark, [*((0, text) for text in mixed + mistyped), (1, half_unknown)]
    )
    accepted_df = language_id.drop_rejected(docs_df, models)
    assert collect_sorted_tuples(accepted_df.select("doc_id")) == [(0,)] * len(
        mixed + mistyped
    )


def test_passage_scores_are_independent_of_batch_size_and_other_texts(
    models, monkeypatch
):
    def get_passage_scores(texts: list[str], text_index: int) -> list[list[float]]:
        batches = kneser_ney.score_passages(
            pa.array(texts), models.arrays.value, models.order
        )
        return [
            row
            for indices, _, losses in batches
            for row in losses[indices == text_index].tolist()
        ]

    text = corpus.prose(1, 300)
    baseline = get_passage_scores([text], 0)
    monkeypatch.setattr(kneser_ney, "_GRAMS_PER_STEP", 100)
    assert (
        len(baseline) > 10
        and get_passage_scores([corpus.prose(2, 7), "", "12", text], 3) == baseline
    )


def test_save_and_load_preserve_predictions(spark, models, odd_docs, out_dir):
    models.save(spark, out_dir)
    model_sets = models, language_id.LanguageModels.load(spark, out_dir)
    before, after = (
        collect_sorted_tuples(language_id.identify_languages(odd_docs, m))
        for m in model_sets
    )
    assert before == after


def test_prediction_uses_full_text(spark, models):
    text = corpus.prose(1, 2000) * 200 + corpus.prose(2, 2000, "ös") * 200
    predictions_df = language_id.identify_languages(
        corpus.documents(spark, [(1, text)]), models
    )
    assert predictions_df.first().lang_pred == "ös"


def test_texts_without_letters_are_undetermined_and_dropped(odd_docs, models):
    docs_df = corpus.with_conflicting_columns(odd_docs, "verdict", "score")
    predictions_df = language_id.identify_languages(docs_df, models)
    corpus.assert_conflicting_columns_preserved(predictions_df, "verdict")
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "score", "rejected"
    )
    assert collect_sorted_tuples(undetermined_df) == [
        (n, 0.0, True) for n in (1, 2, 3, 4)
    ]
    accepted_df = language_id.drop_rejected(docs_df, models)
    assert (
        accepted_df.columns == docs_df.columns
        and accepted_df.count() == predictions_df.filter("NOT rejected").count()
    )
    assert (
        final_plan(accepted_df).count("ArrowEvalPython")
        == final_plan(predictions_df).count("ArrowEval")
        == 1
    )


def test_ties_break_alphabetically_and_unlabelled_training_accepts_text(spark):
    tied_df = corpus.documents(
        spark, [(1, "kari", "b"), (2, "kari", "a"), (3, "1", "c")]
    )
    predictions_df = language_id.identify_languages(tied_df, language_id.train(tied_df))
    assert collect_sorted_tuples(predictions_df.select("doc_id", "lang_pred")) == [
        (1, "a"),
        (2, "a"),
        (3, "und"),
    ]
    unlabelled_df = corpus.documents(spark, [(1, "kari"), (2, None)])
    predictions_df = language_id.identify_languages(
        unlabelled_df, language_id.train(unlabelled_df)
    )
    assert collect_sorted_tuples(predictions_df.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]


def test_duplicates_and_texts_without_letters_do_not_reduce_sample_size(spark):
    texts = [corpus.prose(n, 20) for n in range(30)]
    noise_texts = [texts[0]] * 1000 + [str(n) for n in range(1000)]
    docs_df = corpus.documents(spark, [(0, text, "ka") for text in texts + noise_texts])
    sample = [
        row.text for row in language_id._sample_training_texts(docs_df, 30).collect()
    ]
    assert len(sample) == 30 and set(sample) == set(texts)


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    rows = [
        (d["doc_id"], d["text"], "leak" if d["doc_id"] in labels else d["lang"])
        for d in docs
    ]
    data_dir = corpus.make_data_dir(tmp_path, documents=corpus.table(rows))
    predictions = jobs.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.held_out} == set(labels)
    assert sum(
        labels.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.98 * len(labels)
    assert sum(row.rejected for row in predictions) <= 0.003 * len(predictions)
