"""Test the repetition rules, language and quality classifiers, and Katz backoff model."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cotaste.llm import katz, language, quality
from cotaste.llm.katz import KatzModel, KatzSettings
from cotaste.llm.kernels import suffixes
from cotaste.llm.kernels.factorization import FactorizationMachine, Features
from cotaste.llm.kernels.subwords import Calibration
from cotaste.llm.repetition import apply_repetition_rules
from tests.llm import plain
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    mixed_texts,
    generate_text,
    make_dirty_documents,
)
from tests.support import assert_close, make_df, keyed

TEXTS = mixed_texts()
EDGE_CASE_TEXTS_BY_ID = dict(enumerate(EDGE_CASE_TEXTS))
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_repetition_counts_match_brute_force(spark):
    rows = (
        apply_repetition_rules(make_dirty_documents(documents(spark, TEXTS)))
        .where("doc_id IS NOT NULL")
        .collect()
    )
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        assert plain.repetition_stats(TEXTS[row.doc_id]).items() <= row.asDict().items()


def test_repetition_rules_at_threshold_boundaries(spark):
    def make_text(n_repeated: int, n_unique: int, padding: str = "") -> str:
        repeated = [f"r{n:04}{padding}" for n in range(n_repeated)]
        return " ".join(repeated + [f"o{n:04}" for n in range(n_unique)] + repeated)

    texts = [
        make_text(0, 19),
        make_text(0, 20),
        make_text(7, 6),
        make_text(15, 70),
        make_text(15, 69),
        make_text(15, 70, "x"),
    ]
    texts += [make_text(200, 2000), make_text(201, 2000)]
    rows = (
        apply_repetition_rules(documents(spark, dict(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rows if row.base_failed] == [0, 4]
    assert [row.doc_id for row in rows if row.kept] == [1, 2, 3, 6]
    assert (rows[3].longest_repeat, rows[3].spans) == (15, [(0, 15), (85, 100)])


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4), st.integers(1, 6))
def test_measure_repetition_matches_brute_force(sequences, width):
    actual = suffixes.measure_repetition(
        pa.array([" ".join(sequence) for sequence in sequences]), width
    )
    for n, sequence in enumerate(sequences):
        expected = plain.repetition_stats(" ".join(sequence), width)
        assert actual["n_repeat_words"][n] == expected["n_repeat_words"]
        repeat_lengths = [
            k
            for k in range(width, 40)
            if len(set(grams := plain.ngrams(sequence, k))) < len(grams)
        ]
        assert actual["longest_repeat"][n] == max(repeat_lengths, default=0)


def test_language_identifier_generalizes_to_unseen_texts(spark):
    def make_rows(seeds: range, langs: list) -> list[tuple]:
        seed_lang_pairs = [(n, langs[n % len(langs)]) for n in seeds]
        return [
            (n, generate_text(n, 3 + n % 50, lang), lang, None, None)
            for n, lang in seed_lang_pairs
        ]

    invalid_rows = [(900, None, "aa", None, None), (901, "thing", None, None, None)]
    train_df = make_df(
        spark,
        make_rows(range(200), ["aa"] * 18 + ["bb", "cc"]) + invalid_rows,
        DOCUMENT_SCHEMA,
    )
    model = language.train_identifier(
        make_dirty_documents(train_df), language.LanguageSettings(max_documents=90)
    )
    test_rows = make_rows(range(1000, 1060), list(SYLLABLES))
    predictions = keyed(
        language.identify_language(make_df(spark, test_rows, DOCUMENT_SCHEMA), model), 1
    )
    assert all(
        predictions[doc_id,][0] == lang and not predictions[doc_id,][2]
        for doc_id, _, lang, *_ in test_rows
    )

    edge_case_rows = language.identify_language(
        make_dirty_documents(documents(spark, EDGE_CASE_TEXTS_BY_ID | {99: "漢字"})),
        model,
    ).collect()
    assert len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS_BY_ID) + 3 and all(
        0 <= row.score <= 1 for row in edge_case_rows
    )
    assert {row.doc_id for row in edge_case_rows if row.lang_pred == "und"} == {
        0,
        1,
        2,
        6,
    }
    assert all(row.rejected for row in edge_case_rows if row.doc_id in (0, 6, 99))


def test_calibration_corrects_overconfident_logits():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, (5000, 2))
    n_words = np.full(5000, 100)
    labels = (true_logits + rng.gumbel(size=true_logits.shape)).argmax(axis=1)
    calibration = Calibration.fit(true_logits * 4, n_words, labels)
    calibration = calibration.rejecting(
        true_logits * 4, n_words, labels, precision=0.95
    )
    confidence = calibration.probabilities(true_logits * 4, n_words).max(axis=1)
    is_correct = true_logits.argmax(axis=1) == labels
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.02)
    assert (
        is_correct.mean() < 0.9
        and is_correct[confidence >= calibration.threshold].mean() >= 0.95
    )


def test_quality_classifier_generalizes_to_unseen_texts(spark):
    def make_text(n: int) -> str:
        # Synthetic low-quality text: all caps, excessive symbols, or a single repeated word.
        clean_text = generate_text(n, 30 + n % 90)
        low_quality_texts = [
            clean_text.upper().replace(" ", "!! "),
            clean_text.replace(" ", "### "),
            "buy " * (30 + n % 90),
        ]
        return clean_text if n % 4 else low_quality_texts[n % 3]

    docs_df = make_dirty_documents(
        documents(
            spark, {n: make_text(n) for n in range(100, 400)} | EDGE_CASE_TEXTS_BY_ID
        )
    )
    labels = [(n, int(n % 4 > 0)) for n in range(100, 250)]
    labels += [(None, 1), (3, None), (4, 7), (999, 0)]
    config = quality.QualitySettings(
        metadata=["n_chars", "source"], max_documents=100, n_steps=500
    )
    model = quality.train_classifier(
        docs_df, make_df(spark, labels + labels[:9], LABEL_SCHEMA), config
    )
    scores = model.score(docs_df).collect()
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    retained_test_ids = {
        row.doc_id for row in filtered_df.where("doc_id >= 250").collect()
    }
    assert retained_test_ids == {n for n in range(250, 400) if n % 4}


def test_models_without_training_data_return_defaults(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS_BY_ID, lang=None)
    predictions_df = language.identify_language(
        docs_df, language.train_identifier(docs_df)
    )
    assert set(keyed(predictions_df, 1).values()) == {("und", 0.0, True)}
    classifier = quality.train_classifier(docs_df, make_df(spark, [], LABEL_SCHEMA))
    assert set(keyed(classifier.score(docs_df), 1).values()) == {(0.5,)}
    assert classifier.keep_good(docs_df).count() == len(EDGE_CASE_TEXTS_BY_ID)
    model, corpus = katz.train(docs_df, lit(None).cast("boolean"))
    assert {row[1:] for row in keyed(model.score(corpus), 1).values()} == {
        (0, 0.0, 0.0)
    }


def test_factorization_machine_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.4, (6, 4))
    values = rng.normal(size=6)
    interactions = np.outer(values, values) * (parameters[:, 1:] @ parameters[:, 1:].T)
    logit = 0.3 + values @ parameters[:, 0] + np.triu(interactions, 1).sum()
    features = Features(np.arange(6), values, np.array([0, 6]))
    (probability,) = FactorizationMachine(0.3, parameters).probabilities(features)
    assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_factorization_machine_learns_xor_interaction():
    features = Features(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    model = FactorizationMachine.fit(
        features, labels, np.ones(4), 4, 2, 1500, 0.3, 0.001
    )
    np.testing.assert_allclose(model.probabilities(features), labels, atol=0.1)


@pytest.mark.parametrize(
    "sizes",
    [KatzSettings(2), KatzSettings(4), KatzSettings(3, 5, 20_000, 2000, fan_out=4)],
)
def test_backoff_scores_match_brute_force(spark, sizes):
    reference = plain.KatzBackoffModel(
        [text for doc_id, text in TEXTS.items() if doc_id % 3], sizes.order
    )
    model, corpus = katz.train(documents(spark, TEXTS), col("doc_id") % 3 != 0, sizes)
    expected = {(doc_id,): reference.describe(text) for doc_id, text in TEXTS.items()}
    assert_close(keyed(model.score(corpus), 1), expected, 1e-5)
    assert (model.n_tokens, model.n_words) == (
        reference.after[()].total(),
        len(reference.after[()]),
    )


def test_backoff_conditional_probabilities_sum_to_one():
    model = plain.KatzBackoffModel(TEXTS.values())
    for history in [
        *list(model.after)[:40],
        ("echo", "echo"),
        ("new", "th"),
        ("th", "new"),
    ]:
        in_vocab_mass = sum(
            model.probability(history, word) for word in model.after[()]
        )
        assert in_vocab_mass + model.n_unseen * model.probability(
            history, "new"
        ) == pytest.approx(1, 1e-9)


def test_loaded_backoff_model_scores_every_unseen_row(spark, tmp_path):
    train_texts = {n: generate_text(n, 80) for n in range(30)}
    katz.train(documents(spark, train_texts))[0].save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    reference = plain.KatzBackoffModel(train_texts.values())
    test_df = make_dirty_documents(
        documents(spark, EDGE_CASE_TEXTS_BY_ID | {50: generate_text(500, 40)})
    )
    texts = dict(test_df.select("doc_id", "text").collect())
    scores = model.score(model.encode(test_df))
    assert len(scores := scores.collect()) == 2 * len(EDGE_CASE_TEXTS_BY_ID) + 3
    for doc_id, *values in scores:
        assert values == pytest.approx(reference.describe(texts[doc_id]))
