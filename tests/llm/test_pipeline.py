"""Test that each pipeline stage removes exactly the content it targets. Toxic text and credentials are synthetic."""

from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from formbook.llm.corpus import read_documents
from formbook.sources.scratch import materialize
from tests.llm.corpora import (
    CLASHING_NAMES,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_prose,
    replace_random_words,
)
from tests.llm.plain_tokens import reference_pieces

LABELS_SCHEMA = "doc_id long, toxic int"
CLEAN_DOCS = [document(100 + i, generate_prose(100 + i)) for i in range(120)]
TOXIC_DOCS = [
    document(300 + i, f"{generate_prose(300 + i)} you rotten fool") for i in range(40)
]
SYMBOL_HEAVY_DOC = document(400, generate_prose(400).replace(" ", "### "))
NEAR_DUPLICATE_DOC = document(401, replace_random_words(generate_prose(100), 1))


@pytest.fixture
def data_folder(stored, tmp_path):
    def write_dataset(documents, labels):
        stored(documents, extra_columns=CLASHING_NAMES).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        stored(labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_dataset


def test_each_stage_changes_only_targeted_rows_with_edge_case_input(
    spark, data_folder, vocabulary
):
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in (CLEAN_DOCS + TOXIC_DOCS)[::2]
    ]
    data_dir = data_folder(
        [
            *EDGE_CASE_DOCUMENTS,
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            SYMBOL_HEAVY_DOC,
            NEAR_DUPLICATE_DOC,
        ],
        labels,
    )
    expected_changes = {
        "quality_rules": [None, 1, 2, 3, 4, 11, 400],
        "toxicity": [row[0] for row in TOXIC_DOCS],
        "near_duplicates": [8, 9, 401],
        "secret_scan": [7],
    }
    *filter_stages, (_, pack_stage) = STAGES
    assert [name for name, _ in filter_stages] == list(expected_changes)

    docs_df = read_documents(spark, data_dir)
    for name, stage in filter_stages:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        changed_rows = Counter(input_df.collect()) - Counter(docs_df.collect())
        assert Counter(row.doc_id for row in changed_rows.elements()) == Counter(
            expected_changes[name]
        )

    retained_rows = docs_df.select("doc_id", "text").collect()
    assert (7, LONG_TEXT.replace("at/the/very/end", "[SECRET]")) in retained_rows
    pieces = pack_stage(spark, docs_df, data_dir).collect()
    actual = [
        (p.doc_id, p.start, tuple(np.frombuffer(p.ids, vocabulary.id_type)))
        for p in pieces
    ]
    assert Counter(actual) == Counter(reference_pieces(retained_rows, vocabulary, 4096))


def test_pipeline_handles_empty_corpus(spark, data_folder):
    assert run(spark, data_folder([], [])).collect() == []


def test_end_to_end_run_packs_exactly_the_clean_documents(
    spark, data_folder, vocabulary
):
    labels = [
        (row[0], int(row in TOXIC_DOCS)) for row in (CLEAN_DOCS + TOXIC_DOCS)[::2]
    ]
    pieces = run(
        spark,
        data_folder(
            [*CLEAN_DOCS, *TOXIC_DOCS, SYMBOL_HEAVY_DOC, NEAR_DUPLICATE_DOC], labels
        ),
    ).collect()
    actual = [
        (p.doc_id, p.start, tuple(np.frombuffer(p.ids, vocabulary.id_type)))
        for p in pieces
    ]
    assert Counter(actual) == Counter(reference_pieces(CLEAN_DOCS, vocabulary, 4096))
