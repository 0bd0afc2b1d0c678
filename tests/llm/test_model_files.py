"""Test that classifiers make identical predictions after a save/load round trip."""

import pytest

from cotaste.llm import language, quality
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, tuples


def make_bilingual_documents(spark, n_per_language: int):
    """Build documents with one language for even ids and another for odd ids."""
    even_df = documents(
        spark, {2 * n: generate_text(n, 40, "aa") for n in range(n_per_language)}, "aa"
    )
    odd_df = documents(
        spark,
        {2 * n + 1: generate_text(n, 40, "bb") for n in range(n_per_language)},
        "bb",
    )
    return even_df.union(odd_df)


@pytest.fixture(scope="module")
def later_corpus(spark):
    texts = [
        generate_text(100, 30, "aa"),
        generate_text(101, 30, "bb"),
        *EDGE_CASE_TEXTS,
    ]
    return documents(spark, dict(enumerate(texts)))


@pytest.mark.parametrize("n_each", [0, 30])
def test_language_identifier_round_trip_preserves_predictions(
    spark, tmp_path, later_corpus, n_each
):
    trained = language.train_identifier(make_bilingual_documents(spark, n_each))
    language.save_identifier(spark, str(tmp_path), trained)
    loaded = language.load_identifier(spark, str(tmp_path))
    expected, actual = (
        tuples(language.identify_language(later_corpus, model))
        for model in (trained, loaded)
    )
    assert actual == expected
    assert [row[1] for row in actual[:2]] == (
        ["aa", "bb"] if n_each else ["und", "und"]
    )
    with pytest.raises(ValueError, match="language identifier"):
        quality.load_classifier(spark, str(tmp_path))


@pytest.mark.parametrize("n_each", [0, 30])
def test_quality_classifier_round_trip_preserves_scores(
    spark, tmp_path, later_corpus, n_each
):
    labels_df = make_df(
        spark, [(n, n % 2) for n in range(60)], "doc_id bigint, quality int"
    )
    settings = quality.QualitySettings(metadata=["n_chars"], n_steps=200)
    trained = quality.train_classifier(
        make_bilingual_documents(spark, n_each), labels_df, settings
    )
    quality.save_classifier(spark, str(tmp_path), trained)
    loaded = quality.load_classifier(spark, str(tmp_path))
    assert (loaded.metadata, loaded.n_examples) == (["n_chars"], 2 * n_each)
    assert tuples(loaded.score(later_corpus)) == tuples(trained.score(later_corpus))
