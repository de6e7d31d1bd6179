"""Test each corpus pipeline stage end to end on a corpus with injected data quality issues."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.tables import read_table, write_staging_table
from tests.llm.support import generate_text

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "kept": pa.string(),
    }
)


def write_corpus(data_dir, texts, labels):
    rows = [
        (doc_id, text, ("a", "b", None)[i % 3], len(text or ""), "extra")
        for i, (doc_id, text) in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA),
        data_dir / "documents.parquet",
    )
    columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(90)}
    shared_passage = generate_text(999, 60)
    # Synthetic text, deliberately corrupted for this test.
    corrupted_docs = {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "$$$ ")
        for doc_id in range(100, 130)
    }
    duplicate_docs = {200: clean_docs[0], 201: clean_docs[1] + " and so on"}
    overlapping_docs = {
        300: f"{generate_text(300, 150)} 1{shared_passage}1",
        301: f"2{shared_passage}2 {generate_text(301, 9000)}",
    }
    texts = [
        *{**clean_docs, **corrupted_docs, **duplicate_docs, **overlapping_docs}.items(),
        (2, clean_docs[2]),
        (400, None),
        (401, ""),
        (None, generate_text(402, 200)),
    ]
    data_dir = write_corpus(
        tmp_path,
        texts,
        {**dict.fromkeys(clean_docs, 1), **dict.fromkeys(corrupted_docs, 0)},
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == SCHEMA.names
        docs_df = write_staging_table(run_stage(spark, docs_df, data_dir), stage_name)
        stage_outputs.append(docs_df.collect())
    quality_filtered, doc_deduped, passage_deduped, mixed, packed = stage_outputs

    assert {row.doc_id for row in quality_filtered} - {400, 401} == {
        *clean_docs,
        *duplicate_docs,
        *overlapping_docs,
        None,
    }
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        {row.doc_id for row in quality_filtered} - duplicate_docs.keys()
    )
    expected = {
        **clean_docs,
        **{
            doc_id: text.replace(shared_passage, "")
            for doc_id, text in overlapping_docs.items()
        },
        None: generate_text(402, 200),
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in passage_deduped} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    assert (
        len(mixed) > len(passage_deduped)
        and max(Counter(mixed).values()) == 2
        and set(mixed) <= set(passage_deduped)
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        len(row.token_ids) == 4 * row.length <= 4 * (4096 - row.offset)
        for row in packed
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).count() == 0
