"""Tests that sketches give upper bounds on BM25 scores and search results match brute force."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import queries, queries_sql, search
from leadline.llm.max_sketch import (
    IMPACT_STEP,
    TERM_PATTERN,
    Block,
    Bm25,
    count_terms,
    hash_terms,
    split_terms,
)
from leadline.llm.search import TopDocuments, SearchIndex
from tests.llm.corpora import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.logs import assert_matches_sql, rows


def items(spark, pairs):
    return create_df(spark, pairs, item_id=pa.string(), text=pa.string())


def extract_terms(text):
    return [
        term.encode().lower().decode() for term in re.findall(TERM_PATTERN, text or "")
    ]


def brute_force_search(texts, query_items, top):
    term_counts = [
        (n, Counter(extract_terms(text))) for n, text in texts if n is not None
    ]
    term_counts = [(doc_id, counts) for doc_id, counts in term_counts if counts]
    num_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)

    def score(counts, terms):
        norm = 10 + 90 * counts.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
            for term in terms
        )

    terms_by_item, results = defaultdict(set), []
    for item_id, text in query_items:
        terms_by_item[item_id].update(extract_terms(text))
    for item_id, terms in terms_by_item.items():
        top_docs = sorted(
            (-score(counts, terms), doc_id) for doc_id, counts in term_counts
        )[:top]
        results += [
            (item_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_docs, 1)
            if neg_score
        ]
    return Counter(results)


def build_block(texts):
    terms = split_terms(pa.array(texts))
    norms = Bm25().norms(terms.per_text, len(texts), len(terms.ids))
    return Block.from_row(Block.of(np.arange(len(texts)), terms, norms).as_row(), 0)


@settings(deadline=None)
@given(st.lists(st.text("aZ9É_ \x00/:@[`{\x7f\x85🙂"), min_size=1))
def test_term_splitting_and_counting_match_regex(texts):
    expected = [extract_terms(text) for text in texts]
    terms = split_terms(pa.array(texts))
    assert terms.vocabulary.take(terms.ids).to_pylist() == sum(expected, [])
    assert (
        terms.per_text.tolist()
        == count_terms(pa.array(texts)).tolist()
        == [*map(len, expected)]
    )


def test_upper_bounds_hold_with_low_false_positive_rate():
    block = build_block([generate_text(n, n**2) for n in range(70)])
    all_indices = np.arange(len(block.doc_ids)), np.arange(len(block.vocabulary))
    exact = block.impacts(*all_indices).T
    bounds = IMPACT_STEP * block.upper_steps(hash_terms(block.vocabulary)).astype(int)
    assert np.all(bounds >= exact)
    assert (
        ((bounds > 0) & (exact == 0)).sum(axis=0) / (exact == 0).sum(axis=0)
    ).max() < 0.05


def test_pruning_skips_exact_scoring_for_most_documents():
    block = build_block([generate_text(n, 200) for n in range(1000)])
    term_ids = np.arange(0, 300, 10)
    weights = Bm25.weights(block.holders[term_ids], 1000)
    steps = block.upper_steps(hash_terms(block.vocabulary.take(term_ids)))
    top_docs = TopDocuments(10)
    assert (
        top_docs.challenge(block, IMPACT_STEP * (weights @ steps), term_ids, weights)
        < 200
    )
    scores = block.impacts(np.arange(1000), term_ids) @ weights
    assert top_docs.scores.tolist() == sorted(scores, reverse=True)[:10]


@pytest.mark.parametrize("top, terms_per_batch", [(10, 10_000), (3, 60)])
def test_edge_case_rows_and_ties_match_brute_force(
    spark, tmp_path, monkeypatch, top, terms_per_batch
):
    monkeypatch.setattr(search, "BLOCK_BYTES", 2**15)
    duplicates = [
        (1000 - n, "Common " + generate_text("copied", 30)) for n in range(100)
    ]
    varied = [(n, "common " + generate_text(n, n % 90)) for n in range(100, 300)]
    texts = [*make_edge_case_rows(), *duplicates, *varied]
    query_items = [
        *((f"part of {n}", generate_text(n, 12)) for n in (150, 170, "long", "copied")),
        ("twice", generate_text("twice", 9) * 2),
        ("in two rows", "LOWEST"),
        ("in two rows", "highest, lowest"),
        (None, "İstanbul 日本語のテキスト"),
        ("everywhere", "common"),
        ("huge", "x" * 30_000),
        *(("nothing", text) for text in (None, "", "?!", "unheardof")),
    ]
    SearchIndex.build(
        add_conflicting_columns(documents(spark, texts)), f"{tmp_path}/index"
    )
    index = SearchIndex.open(spark, f"{tmp_path}/index")
    actual = index.search(
        add_conflicting_columns(items(spark, query_items), "term", "rank"),
        top,
        terms_per_batch,
    )
    assert Counter(rows(actual)) == brute_force_search(texts, query_items, top)


def test_sample_corpus_matches_sql(spark, sample_dir):
    ranked = queries.ranked_documents(spark, sample_dir)
    assert assert_matches_sql(ranked, queries_sql.RANKED_DOCUMENTS_SQL, sample_dir) > 0


@pytest.mark.parametrize("texts, wanted", [([], [("a", "word")]), ([(1, "word")], [])])
def test_handles_empty_input(spark, texts, wanted):
    assert (
        SearchIndex.build(documents(spark, texts))
        .search(items(spark, wanted))
        .collect()
        == []
    )
