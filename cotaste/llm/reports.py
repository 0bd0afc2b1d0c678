"""Compact reports that run each corpus operator on a data directory's full ``documents`` table.

Texts and token ids are reported as digests, so two runs or two systems can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from cotaste.llm import bpe, katz, language, packing, quality
from cotaste.llm.corpus import document_fold, read_documents
from cotaste.llm.exact_dedup import find_exact_duplicates
from cotaste.llm.repetition import apply_repetition_rules
from cotaste.llm.simhash import find_near_duplicates
from cotaste.llm.substring_dedup import remove_repeats
from cotaste.llm.token_store import TokenStore
from cotaste.workspace import output_path

STORED_END_ID = 2


def _is_classifier_holdout() -> Column:
    return (document_fold(4) == 2).alias("held_out")


def quality_model(documents: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out 25%."""
    labels = documents.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    settings = quality.QualitySettings(
        metadata=[c for c in documents.columns if c == "n_chars"]
    )
    return quality.train_classifier(
        documents, labels.where(~_is_classifier_holdout()), settings
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    pieces = packing.tokenize_into_pieces(documents)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read_documents(spark, data_dir)
    is_holdout = _is_classifier_holdout()
    predictions = language.identify_language(
        documents, language.train_identifier(documents.where(~is_holdout))
    )
    return predictions.select("doc_id", is_holdout, "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    documents = read_documents(spark, data_dir)
    scores = quality_model(documents, data_dir).score(documents)
    predicted = (
        (col("score") >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", _is_classifier_holdout(), "score", predicted)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the rules."""
    results = apply_repetition_rules(read_documents(spark, data_dir))
    detail_columns = ["repeat_chars", "longest_repeat"]
    return results.select(
        *results.drop("spans", *detail_columns).columns, *detail_columns
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by substring deduplication and hash the remainder."""
    deduplicated = remove_repeats(read_documents(spark, data_dir))
    digest = sha2(trim(regexp_replace("text", r"[ \x09-\x0D]+", " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing_plan(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz backoff model trained on 90% of the documents."""
    is_holdout = (document_fold(10) == 0).alias("held_out")
    model, corpus = katz.train(read_documents(spark, data_dir), ~is_holdout)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    columns = [
        "doc_id",
        is_holdout,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return model.score(corpus).select(columns)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, then hash the token ids and the decoded text."""
    return bpe.encode(read_documents(spark, data_dir), decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to the ``tokens`` store and return its index with document checksums."""
    store = TokenStore(spark, output_path(spark, output_dir, "tokens"))
    store.write(read_documents(spark, data_dir), STORED_END_ID)
    checksum = crc32(bpe.ids_to_binary(col("ids"))).alias("ids_crc32")
    return store.index().join(store.documents().select("doc_id", checksum), "doc_id")
