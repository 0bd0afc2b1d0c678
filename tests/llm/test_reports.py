"""Test the corpus reports and pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cotaste.llm import reports, reports_sql
from cotaste.llm.__main__ import REPORTS, main
from cotaste.llm.corpus import read_documents, write_scratch_table
from cotaste.sources.outputs import Table
from tests.llm import plain
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    mixed_texts,
    tokenizer_file,
    make_dirty_documents,
)
from tests.support import arrow_table, assert_same_table, tuples


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def token_id_bytes(text: str | None, *end_ids: int) -> bytes:
    return np.array(
        [*plain.token_ids(text, tokenizer_file()), *end_ids], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict:
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    ("report", "table", "label", "predicted"),
    [
        (reports.document_languages, "documents", "lang", "lang_pred"),
        (reports.quality_scores, "labels", "quality", "predicted"),
    ],
)
def test_classifier_accuracy_on_held_out_rows(
    spark, larger_dir, report, table, label, predicted
):
    true_labels = column(larger_dir, table, label)
    rows = report(spark, larger_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row[predicted] == true_labels[row.doc_id] for row in held_out]) > 0.95
    )


def test_duplicate_reports(spark, sample_dir, texts):
    exact_groups = [
        (doc_id, *rest)
        for doc_id, rest in sorted(plain.exact_duplicates(texts).items())
    ]
    assert tuples(reports.exact_duplicate_groups(spark, sample_dir)) == exact_groups
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in texts.items()}
    near_groups = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in sorted(plain.components(fingerprints).items())
    ]
    assert tuples(reports.near_duplicate_groups(spark, sample_dir)) == near_groups
    assert tuples(reports.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            n_words := len(plain.words(texts[doc_id])),
            n_words - len(remaining),
            plain.sha256(" ".join(remaining)),
        )
        for doc_id, remaining in plain.words_after_span_dedup(texts).items()
    ]


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "repeated_passages"])
def test_duplicate_reports_match_reference_sql(spark, tmp_path, name):
    table = documents(spark, mixed_texts()).toArrow()
    pq.write_table(table, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = connection.register("documents", table).sql(
            getattr(reports_sql, name.upper())
        )
        assert_same_table(
            REPORTS[name](spark, str(tmp_path)).toArrow(), pa.table(expected)
        )


def test_token_reports(spark, sample_dir, texts):
    expected_round_trips = []
    expected_stored = []
    start = 0
    for doc_id, text in texts.items():
        ids = plain.token_ids(text, tokenizer_file())
        decoded = plain.tokenizer(tokenizer_file()).decode(
            ids, skip_special_tokens=False
        )
        digests = hashlib.sha256(token_id_bytes(text)).hexdigest(), plain.sha256(
            decoded
        )
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_stored.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(token_id_bytes(text, 2)))
        )
        start += len(ids) + 1
    assert tuples(reports.token_round_trips(spark, sample_dir)) == expected_round_trips
    assert tuples(reports.stored_tokens(spark, sample_dir)) == expected_stored


def test_language_model_training_excludes_held_out_rows(spark, sample_dir, texts):
    model = plain.KatzBackoffModel(
        text for doc_id, text in texts.items() if assign_fold(doc_id, 10)
    )
    rows = reports.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for doc_id, held_out, n_tokens, n_known, train_tokens, *scores in rows:
        assert (held_out, train_tokens) == (
            assign_fold(doc_id, 10) == 0,
            model.after[()].total(),
        )
        assert [n_tokens, n_known, *scores] == pytest.approx(
            model.describe(texts[doc_id])
        )


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    edge_case_df = documents(spark, dict(enumerate(EDGE_CASE_TEXTS, 1000)))
    docs_df = source_df = make_dirty_documents(
        read_documents(spark, sample_dir).union(edge_case_df)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = write_scratch_table(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs.append(
            dict(docs_df.where("doc_id IS NOT NULL").select("doc_id", "text").collect())
        )
    quality_filtered, exact_deduped, near_deduped, span_deduped = stage_outputs
    labels = column(sample_dir, "labels", "quality")
    assert (
        np.mean(
            [(doc_id in quality_filtered) == label for doc_id, label in labels.items()]
        )
        > 0.95
    )
    assert exact_deduped.keys() == {
        doc_id
        for doc_id, row in plain.exact_duplicates(quality_filtered).items()
        if row[2]
    }
    component_ids = plain.components(
        {doc_id: plain.fingerprint(text) for doc_id, text in exact_deduped.items()}
    )
    assert near_deduped.keys() == set(component_ids.values())
    assert {
        doc_id: plain.words(text) for doc_id, text in span_deduped.items()
    } == plain.words_after_span_dedup(near_deduped)
    assert docs_df.where("NOT n_chars <=> length(text)").isEmpty()

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir)
    assert tuples(pieces_df.select("doc_id", "start", "ids_crc32")) == [
        (doc_id, start // 4, zlib.crc32(data[start : start + 4 * 2048]))
        for doc_id, data in sorted(
            (doc_id, token_id_bytes(text, 0)) for doc_id, text in span_deduped.items()
        )
        for start in range(0, len(data), 4 * 2048)
    ]


@pytest.mark.parametrize("report", [*REPORTS.values(), corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, report):
    pq.write_table(arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet")
    pq.write_table(
        arrow_table([], "doc_id bigint, quality int"), tmp_path / "labels.parquet"
    )
    result_df = report(spark, str(tmp_path))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_cli_writes_report(spark, sample_dir, tmp_path, texts):
    main(["repetition_verdicts", sample_dir, str(tmp_path)])
    rows = Table(spark, f"{tmp_path}/reports/repetition_verdicts").read().collect()
    assert len(rows) == len(texts)
    assert all(
        plain.repetition_stats(texts[row.doc_id]).items() <= row.asDict().items()
        for row in rows
    )
