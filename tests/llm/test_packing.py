"""Tests that pieces preserve token IDs and are packed into sequences efficiently, without gaps."""

import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadline.llm import queries
from leadline.llm.grouping_search import BinPacking
from leadline.llm.packing import IslandSearchConfig, pack_pieces, assemble_sequences
from leadline.llm.tokens import encodes_words_independently, tokenize_into_pieces
from tests.llm.corpora import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.logs import rows

FRAGMENTS = (
    *"aZ'.,!?-<|>1 \t\n\u00a0\u2003\u0301\u030c\u0338\x1fJéİΣß日🙂",
    *("'s", "'LL", "Word", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>"),
)


def encode(name, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def count_gapless_sequences(packed, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def generate_triplet_lengths(num_bins):
    """Generate three lengths per bin that sum to exactly 1,000, a hard case for best fit."""
    rng = random.Random(3)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(num_bins)]
    return [length for a, b in pairs for length in (a, b, 1000 - a - b)]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_concatenated_pieces_match_tokenizer_ids(spark, name):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)]
    pieces = tokenize_into_pieces(
        documents(spark, enumerate(texts)), queries.resolve_tokenizer_path(name), 8
    )
    ids_by_doc = defaultdict(list)
    for doc_id, piece, start, length, ids in rows(pieces):
        assert (
            start == 8 * piece == len(ids_by_doc[doc_id])
            and 0 < length == len(ids) // 4 <= 8
        )
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == encode(name, texts)


@pytest.mark.parametrize("added", ["new york", "ork"])
def test_encodes_added_tokens_across_or_inside_words(spark, tmp_path, added):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert encodes_words_independently(json.loads(tokenizer.to_str()))
    tokenizer.add_tokens([added])
    path = str(tmp_path / "tokenizer.json")
    text = "Working in New York"
    tokenizer.save(path)
    (piece,) = tokenize_into_pieces(documents(spark, [(1, text)]), path).collect()
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id(added) in expected
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 0]


def test_crossover_preserves_fuller_donor_bins():
    problem = BinPacking(np.array([6, 4, 5, 3, 2, 9]), 10, np.random.default_rng(0))
    child = problem.cross(np.array([0, 1, 1, 0, 2, 3]), np.array([0, 0, 1, 2, 3, 4]))
    assert (
        child[0] == child[1]
        and child[2] == child[3] == child[4]
        and len(set(child)) == 3
    )


def test_island_search_outperforms_best_fit(spark):
    lengths = generate_triplet_lengths(60)
    problem = BinPacking(np.array(lengths), 1000, np.random.default_rng(0))
    best_fit_bins, _ = problem.cost(problem.first_population(1)[0])
    packed = pack_pieces(
        create_df(spark, zip(lengths), length=pa.int32()), IslandSearchConfig(1000)
    ).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    assert count_gapless_sequences(packed, 1000) <= 63 < best_fit_bins


def test_sequence_count_matches_exhaustive_search_on_small_input(spark):
    def count_min_bins(lengths, loads=()):
        if not lengths:
            return len(loads)
        first, *rest = lengths
        updated_loads = (
            loads[:n] + (load + first,) + loads[n + 1 :] for n, load in enumerate(loads)
        )
        return min(
            count_min_bins(rest, candidate)
            for candidate in (*updated_loads, (*loads, first))
            if max(candidate) <= 2048
        )

    lengths = [1020, 820, 820, 610, 610, 610, 610, 610, 410]
    packed = pack_pieces(
        create_df(spark, [(length,) for length in lengths], length=pa.int64())
    ).collect()
    assert count_gapless_sequences(packed, 2048) == count_min_bins(lengths)


def test_best_packing_migrates_to_next_island():
    config = IslandSearchConfig(1000)
    lengths = generate_triplet_lengths(10)
    pool = pa.table({"pool": [0] * 30, "item": range(30), "length": lengths})
    initial_population = config.found_islands(pool)
    migrant, best, *_ = config.run_epoch(
        initial_population[-config.population :], 0
    ).to_pylist()
    assert migrant == best | {"island": 0} and best["island"] == config.islands - 1


def test_documents_round_trip_through_sequences(spark):
    texts = [generate_text(seed, seed % 40) for seed in range(150)]
    path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(documents(spark, enumerate(texts)), path, 256)
    actual = {}
    for row in assemble_sequences(
        pack_pieces(pieces, IslandSearchConfig(256, pool_size=40))
    ).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual |= {doc_id: part.tolist() for doc_id, part in zip(row.doc_ids, parts)}
    assert actual == dict(enumerate(encode(queries.PACKING_TOKENIZER, texts)))


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, sample_dir):
    doc_ids, texts = zip(
        *rows(queries.table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected = [
        (doc_id, start // 2048, start, len(part), zlib.crc32(np.array(part, "<u4")))
        for doc_id, ids in zip(doc_ids, encode(queries.PACKING_TOKENIZER, texts))
        for start in range(0, len(ids), 2048)
        for part in [ids[start : start + 2048]]
    ]
    packed = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed) == expected
    assert (
        count_gapless_sequences(packed, 2048)
        < sum(row.length for row in packed) / 2048 + 2
    )


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    pieces = tokenize_into_pieces(
        docs, queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    packed = pack_pieces(
        pieces.selectExpr("*", "'mine' AS item", "'mine' AS offset")
    ).collect()
    encoded = encode(
        queries.PACKING_TOKENIZER, [text for _, text in make_edge_case_rows()]
    )
    assert sum(row.length for row in packed) == sum(map(len, encoded))
    assert sum(row.piece == 0 and row.item == "mine" for row in packed) == len(encoded)
    count_gapless_sequences(packed, 2048)


def test_invalid_lengths_get_null_offsets(spark):
    packed = pack_pieces(
        create_df(spark, zip([None, 0, 5, 2048, 2049]), length=pa.int64())
    )
    expected = [(0, None), (5, 0), (2048, 0), (2049, None), (None, None)]
    assert rows(packed, "length", "offset") == expected


def test_handles_empty_input(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []
