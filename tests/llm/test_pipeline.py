"""End-to-end tests that each pipeline stage processes the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from leadline.llm import queries
from leadline.llm.corpus import staged
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences, encode


def write_input_data(spark, data_dir, texts, labels):
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in texts]
    docs = create_df(
        spark, rows, doc_id=pa.int64(), text="str", source="str", n_chars=pa.int64()
    )
    add_conflicting_columns(docs, "document").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_with_edge_case_rows(spark, tmp_path):
    clean = {n: generate_text(n, 30 + n) for n in range(100, 140)}
    # Deliberately corrupt these texts to exercise the quality filter.
    low_quality = {
        n: generate_text(n, 90).upper().replace(" ", "!! ") for n in range(200, 220)
    }
    passage = generate_text("passage", 60)
    duplicates = {300: clean[100], 301: clean[101] + " More."}
    duplicates |= {n: f"{generate_text(n, 81)}\n{passage}" for n in (302, 303)}
    texts = [*(clean | low_quality | duplicates).items(), *make_edge_case_rows()]
    data_dir = write_input_data(
        spark, tmp_path, texts, [(n, int(n in clean)) for n in clean | low_quality]
    )

    docs = queries.table(spark, data_dir, "documents")
    results = []
    schema = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        docs = staged(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, deduplicated, trimmed = (
        {row.doc_id: row.text for row in output} for output in results[:3]
    )
    *_, before_mix, mixed, packed = results

    assert (
        filtered.keys() >= (clean | duplicates).keys()
        and not filtered.keys() & low_quality.keys()
    )
    assert filtered.keys() - deduplicated.keys() == {300, 301}
    assert (
        passage in trimmed[302]
        and passage[:50] not in trimmed[303]
        and clean.items() <= trimmed.items()
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    word_counts = [
        sum(len(row.text.split()) for row in output) for output in (before_mix, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=16)
    first_pieces = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_pieces == Counter(row.doc_id for row in mixed)
    tokens = encode(queries.PACKING_TOKENIZER, [row.text for row in mixed])
    assert sum(row.length for row in packed) == sum(map(len, tokens))
    count_gapless_sequences(packed, 2048)


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [], [])).collect()
        == []
    )
