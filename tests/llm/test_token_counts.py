"""Tests that token counts match the ``tokenizers`` unigram model, including tie-breaking."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from leadline.llm import queries, texts
from leadline.llm.token_counts import UnigramCounter
from tests.llm.corpora import documents, make_edge_case_rows, add_conflicting_columns
from tests.logs import rows


def count_reference_tokens(counter, strings):
    min_score = min(counter.scores.values())
    fallback = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    vocabulary = [("<unk>", min_score), *counter.scores.items(), *fallback]
    model = Unigram(vocabulary, 0, counter.byte_fallback)
    return [len(model.tokenize(counter.normalize(string or ""))) for string in strings]


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter.from_sentencepiece(
        queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.lists(st.text("abé▁日", max_size=14), min_size=1),
    st.booleans(),
)
def test_small_vocabularies_with_ties_match_reference(scores, strings, byte_fallback):
    small_counter = UnigramCounter(scores, str, byte_fallback)
    assert small_counter.count_texts(
        pa.array(strings)
    ).to_pylist() == count_reference_tokens(small_counter, strings)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -2.0, "cd": -1.0}
    assert UnigramCounter(scores, str).count_word("abcd") == 3


def test_word_cache_returns_correct_results_when_full(monkeypatch):
    monkeypatch.setattr(texts, "CACHED_WORD_BYTES", 10)
    cache = texts.WordCache(pa.compute.utf8_upper)
    for words in (["a", "b"], ["c", "a"], ["b", "d", "c"], []):
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word.upper() for word in words
        ]


def test_sample_corpus_matches_reference(spark, sample_dir, counter):
    doc_ids, strings = zip(
        *rows(queries.table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = list(zip(doc_ids, count_reference_tokens(counter, strings)))
    assert rows(queries.unigram_token_counts(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark, counter):
    counts_df = counter.count(
        add_conflicting_columns(documents(spark, make_edge_case_rows()), "n_tokens")
    )
    strings, counts = zip(*rows(counts_df, "text", "n_tokens"))
    assert list(counts) == count_reference_tokens(counter, strings) and len(
        counts
    ) == len(make_edge_case_rows())


def test_handles_empty_input(spark, counter):
    assert counter.count(documents(spark, [])).collect() == []
