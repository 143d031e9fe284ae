"""Tests for the corpus pipeline using synthetic cases. The test credential is fake."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.encoding import read_tokenizer
from rollbook.llm.queries import TRAINING_TOKENIZER
from rollbook.llm.tasks import settle
from tests.helpers import make_df, listed
from tests.llm.corpus import edge_case_rows, random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def corpus(rows, output_dir):
    labelled_rows = [
        (doc_id, text, "en" if doc_id else None, None, 0) for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(make_df(DOCUMENTS_SCHEMA, labelled_rows))
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    benchmark_df = make_df(
        "item_id bigint, text string", [(1, random_text("question", 20))]
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        (1, random_text(1, 100)),
        (2, random_text(1, 98)),
        (3, f"{random_text(3, 50)} {random_text('question', 12)}"),
        (4, f"{random_text(4, 50)} password: not-a-real-one"),
        *edge_case_rows(),
    ]
    input_df = docs_df = corpus(rows, tmp_path)
    expected_ids = [doc_id for doc_id, _ in rows]
    removed_ids_by_stage = {
        "language_id": [901, 902, 903, None],
        "near_duplicates": [2, 904],
        "decontamination": [3],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = settle(stage(spark, docs_df, str(tmp_path)))
        for doc_id in removed_ids_by_stage.get(name, []):
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(str(i) for (i,) in listed(docs_df, "doc_id")) == sorted(
            map(str, expected_ids)
        )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {piece.doc_id for piece in pieces} == set(expected_ids)
    packed = b"".join(piece.token_ids for piece in pieces if piece.doc_id == 4)
    tokenizer = Tokenizer.from_str(read_tokenizer(TRAINING_TOKENIZER))
    redacted_token_ids = tokenizer.encode(
        f"{random_text(4, 50)} password: [REDACTED]"
    ).ids
    assert np.frombuffer(packed, "<u4").tolist() == [*redacted_token_ids, 1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus([], tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    docs_df = corpus(edge_case_rows(), tmp_path)
    results = {
        name: stage(spark, docs_df, str(tmp_path))
        for name, stage in corpus_pipeline.STAGES
    }
    assert results.pop("packing").filter("start = 0").count() == 10
    assert [result.count() for result in results.values()] == [6, 9, 10, 10]
