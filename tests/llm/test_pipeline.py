"""Test that each pipeline stage applies its transformation and that all queries handle empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    junk,
    prose,
    table,
    with_edge_case_rows,
)
from viewmill.llm import queries
from viewmill.sources.workspace import materialize

QUERIES = [
    queries.token_records,
    queries.embedding_duplicates,
    queries.repeated_passages,
    queries.quality_scores,
    queries.packed_sequences,
    queries.page_texts,
    queries.secret_spans,
    queries.divergence_verdicts,
    queries.jaccard_classes,
    queries.bpe_round_trip,
    corpus_pipeline.run,
]


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, random, tmp_path):
    texts = [
        (junk if i % 5 == 4 else prose)(random, random.randint(60, 200))
        for i in range(200)
    ]
    labels = {"doc_id": range(200), "quality": [int(i % 5 != 4) for i in range(200)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    passage_prefix = prose(random, 100)
    secret_prefix = prose(random, 100)
    # The password is a dummy test value.
    texts += [
        apply_random_edits(random, texts[5], 1),
        f"{passage_prefix} {texts[6]}",
        f"{secret_prefix} password: not-a-real-one",
    ]
    docs = create_documents_df(spark, with_edge_case_rows(texts))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == corpus_pipeline.COLUMNS

    rows = docs.collect()
    text_by_id = {row.doc_id: row.text for row in rows}
    assert len(text_by_id) == len(rows) and all(
        row.n_chars == len(row.text) for row in rows if row.text is not None
    )
    assert all(
        text_by_id.get(i) == (None if i % 5 == 4 else texts[i]) for i in range(3, 200)
    )
    assert 200 not in text_by_id
    assert text_by_id[201] == f"{passage_prefix} "
    assert text_by_id[202] == f"{secret_prefix} password: [SECRET]"
    assert {
        segment.doc_id
        for segment in corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    } == set(text_by_id)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, exports, tmp_path, query):
    for name in (
        "documents.parquet",
        "embeddings.parquet",
        "labels.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(exports / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []
