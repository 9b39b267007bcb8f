"""Tests that anchors are closed syncmers, are stable under unrelated edits, and align documents."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from leadline.llm.fingerprints import (
    CHARACTER_PATTERN,
    Syncmers,
    fingerprint_similarity,
    find_shared_passages,
)
from tests.llm.corpora import (
    documents,
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.logs import rows


def compute_fingerprints(spark, texts, syncmers=Syncmers()):
    docs = documents(spark, enumerate(texts))
    return docs.select("doc_id", syncmers.fingerprint("text").alias("fingerprint"))


def compute_similarities(spark, pairs):
    df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], n="int32", a="str", b="str"
    )
    return [value for _, value in rows(df, "n", fingerprint_similarity("a", "b"))]


def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark):
    text, k, s = generate_text(0, 80), 9, 3
    symbols = [""] * (k - 1) + list(text)
    smers = [
        (offset, *symbols[offset : offset + s])
        for offset in range(len(symbols) - s + 1)
    ]
    df = create_df(spark, smers, at=pa.int32(), a="str", b="str", c="str")
    smer_hashes = [value for _, value in rows(df, "at", xxhash64("a", "b", "c"))]
    kmers = [smer_hashes[offset : offset + k - s + 1] for offset in range(len(text))]
    expected = [
        end for end, kmer in enumerate(kmers, 1) if min(kmer) in (kmer[0], kmer[-1])
    ]

    fingerprint = (
        compute_fingerprints(spark, [text], Syncmers(k, s, CHARACTER_PATTERN))
        .first()
        .fingerprint
    )
    distances = [int(code, 16) % 256 for code in fingerprint.split()]
    assert list(accumulate(distances)) == expected and max(distances) <= k - s


def test_similarity_equals_multiset_jaccard_index(spark):
    rng = random.Random(0)
    token_pairs = [
        [rng.choices("ABCDE", k=rng.randint(1, 12)) for _ in "ab"] for _ in range(200)
    ]
    multisets = [tuple(map(Counter, pair)) for pair in token_pairs]
    actual = compute_similarities(
        spark, [tuple(map(" ".join, pair)) for pair in token_pairs] + [("A", None)]
    )
    assert actual == [*((a & b).total() / (a | b).total() for a, b in multisets), None]


def test_similarity_reflects_shared_text_regardless_of_position(spark):
    a, b, c = (" ".join(words(seed, 1000)) for seed in "abc")
    cjk_text = "".join(random.Random(0).choices("日本語文章漢字仮名読書", k=2000))
    texts = [
        f"{a} {b}",
        f"{a} {b}",
        f"{b} {a}",
        f"{c} {a}",
        c,
        cjk_text,
        "あ" + cjk_text,
    ]
    baseline, *variants, unshifted, shifted = (
        value for _, value in rows(compute_fingerprints(spark, texts))
    )
    actual = compute_similarities(
        spark, [*((baseline, variant) for variant in variants), (unshifted, shifted)]
    )
    assert actual == pytest.approx([1, 1, 1 / 3, 0, 1], abs=0.05) and actual[0] == 1


def test_shared_passages_are_located_in_both_documents(spark):
    passage = words("passage", 100)
    texts = [" ".join(words(n, n) + passage + words(-n - 1, 30)) for n in (20, 70)] + [
        generate_text(9, 50)
    ]
    pairs = create_df(
        spark, [(0, 1), (0, 1), (0, 2), (0, 9), (None, 1)], a=pa.int64(), b=pa.int64()
    )
    (actual,) = find_shared_passages(
        compute_fingerprints(spark, texts), pairs
    ).collect()
    assert (actual.a, actual.b, actual.shift) == (0, 1, 50)
    assert 28 <= actual.first < 34 and 114 < actual.last <= 120


def test_plan_tokenizes_once_and_has_no_python_udfs(spark, sample_dir, capsys):
    fingerprinted = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "fingerprint", Syncmers().fingerprint("text")
    )
    fingerprinted.select(fingerprint_similarity("fingerprint", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and "Python" not in plan


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    fingerprinted = docs.withColumn("mark", Syncmers().fingerprint("text"))
    actual = rows(fingerprinted, "text", "mark", fingerprint_similarity("mark", "mark"))
    assert len({fingerprint for _, fingerprint, _ in actual}) == len(
        {(text or "").strip() for text, *_ in actual}
    )
    assert [similarity for *_, similarity in actual] == [1] * len(make_edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    pairs = create_df(spark, [], a=pa.int64(), b=pa.int64())
    assert find_shared_passages(compute_fingerprints(spark, []), pairs).collect() == []
