"""Tests for Sainte-Laguë apportionment and word allocation across sources and shards."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import queries, queries_sql
from leadline.llm.apportion import allocate_capped_shares, allocate_sainte_lague
from leadline.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.logs import assert_matches_sql, rows


def weights(spark, pairs):
    return create_df(spark, pairs, source=pa.string(), weight=pa.float64())


def create_docs_with_source(spark, records):
    return create_df(
        spark, records, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 40)), min_size=1),
    st.integers(0, 90),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    expected = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            n
            for n, (votes, limit) in enumerate(parties)
            if votes and expected[n] < limit
        ]
        if eligible:
            expected[
                max(
                    eligible, key=lambda n: Fraction(parties[n][0], 2 * expected[n] + 1)
                )
            ] += 1
    votes, limits = np.array(parties).T
    assert allocate_sainte_lague(votes, seats, limits).tolist() == expected


def test_excess_is_redistributed_until_shares_are_within_caps():
    shares = allocate_capped_shares(
        100, np.array([2, 1, 1, 0]), np.array([10, 40, 300, 300])
    )
    assert shares.tolist() == [10, 40, 50, 0]


def test_shards_match_target_mix_regardless_of_partitioning(spark, at_scale):
    sizes = [
        (n, "hot" if n % 3 else "rest" if n % 60 else None, 50 + n % 70)
        for n in range(3000)
    ]
    docs = create_df(
        spark, sizes, doc_id=pa.int64(), source=pa.string(), size=pa.int64()
    )
    weights_df = weights(spark, [("hot", 1), ("rest", 2), (None, 3)])
    config = MixConfig(shard_documents=600)
    plan = plan_mix(docs, weights_df, config).toPandas().fillna("none")

    total = plan["size"].sum()
    by_source = plan.groupby("source")
    capped_target = 3 * by_source["size"].sum()["none"]
    targets = [
        (total - capped_target) / 3,
        capped_target,
        2 * (total - capped_target) / 3,
    ]
    assert by_source.target.max().tolist() == pytest.approx(targets)
    assert by_source.taken.sum().tolist() == pytest.approx(
        targets, abs=5 * config.block_words
    )
    assert (plan.taken <= 3 * plan["size"]).all() and (
        plan.taken % plan["size"] > 0
    ).sum() <= 15
    by_shard = plan.groupby(["source", "shard"]).taken.sum()
    assert (by_shard["rest"] / by_shard["hot"]).tolist() == pytest.approx(
        [2] * 5, rel=0.25
    )

    allocations = sorted(zip(plan.doc_id, plan.taken))
    assert (
        rows(plan_mix(docs.repartition(7), weights_df, config), "doc_id", "taken")
        == allocations
    )
    reseeded_config = MixConfig(shard_documents=600, seed=1)
    assert (
        rows(plan_mix(docs, weights_df, reseeded_config), "doc_id", "taken")
        != allocations
    )


def test_mixed_texts_match_allocated_word_counts(spark):
    texts = {n: " " + generate_text(n, 100) for n in range(8)}
    docs = create_docs_with_source(
        spark, [(n, text, "abcd"[n // 2]) for n, text in texts.items()]
    )
    weights_df = weights(spark, [("a", 1), ("b", 5), ("c", 0), ("unknown", 9)])
    word_counts = Counter()
    for doc_id, text, source in mix_sources(
        docs, weights_df, MixConfig(0.75, block_words=1)
    ).collect():
        assert text == texts[doc_id]
        word_counts[source] += len(text.split())
    assert word_counts == {"a": 100, "b": 500}
    for share, copies in [(0.04, 0), (0.08, 1)]:
        mixed_rows = mix_sources(
            docs, weights(spark, [("d", 1)]), MixConfig(share)
        ).collect()
        assert [row.text == texts[row.doc_id] for row in mixed_rows] == [True] * copies


def test_targets_and_totals_match_reference_calculation(spark, tmp_path):
    sizes = {"a": 900, "b": 20, "c": 100, "d": 500, None: 0}
    records = [
        (n, "word " * (sizes[name] // 4), name) for n, name in enumerate([*sizes] * 4)
    ]
    create_docs_with_source(spark, records).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    remaining, targets = dict(zip(sizes, (1, 2, 3, 1, 2))), {}
    while remaining:
        unit = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(remaining.values())
        )
        capped = {
            name: 3 * sizes[name]
            for name in remaining
            if unit * remaining[name] > 3 * sizes[name]
        }
        targets |= capped or {name: unit * weight for name, weight in remaining.items()}
        remaining = {
            name: weight for name, weight in remaining.items() if name not in targets
        }

    plan = queries.source_mix(spark, str(tmp_path))
    for source, target, allocated in (
        plan.groupBy("source", "target").sum("taken").collect()
    ):
        assert target == pytest.approx(float(targets[source]))
        assert allocated == pytest.approx(target, abs=MixConfig.block_words)


def test_source_with_few_documents_per_shard_is_not_truncated(spark):
    texts = {n: generate_text(n, 100) for n in range(2000)}
    docs = create_docs_with_source(
        spark, [(n, text, "big" if n % 50 else "small") for n, text in texts.items()]
    )
    weights_df = weights(spark, [("big", 99), ("small", 1)])
    word_counts = Counter()
    truncated_counts = Counter()
    for doc_id, text, source in mix_sources(
        docs, weights_df, MixConfig(shard_documents=16)
    ).collect():
        word_counts[source] += len(text.split())
        truncated_counts[source] += text != texts[doc_id]
    assert word_counts == {"big": 198_000, "small": 2000}
    assert truncated_counts == {"big": 0, "small": 0}


def test_sample_corpus_matches_sql_sizes_and_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir)
    sizes = plan.select("doc_id", "size", "source_size")
    assert_matches_sql(sizes, queries_sql.DOCUMENT_AND_SOURCE_SIZES_SQL, sample_dir)
    for _, target, allocated in plan.groupBy("source", "target").sum("taken").collect():
        assert allocated == pytest.approx(target, abs=MixConfig.block_words)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = create_docs_with_source(
        spark, [(1, "", name) for name in ("é", None, "a", "Z", "", "a")]
    )
    expected = [("", 1), ("Z", 2), ("a", 3), ("é", 1), (None, 2)]
    assert rows(queries.assign_cyclic_weights(docs)) == expected


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        create_docs_with_source(spark, [(*row, None) for row in make_edge_case_rows()]),
        "taken",
        "document",
    )
    mixed = mix_sources(docs, weights(spark, [(None, 1)]), MixConfig(block_words=1))
    assert rows(mixed) == rows(docs.where(r"text RLIKE '\\S'"))


def test_handles_empty_input(spark):
    assert (
        mix_sources(create_docs_with_source(spark, []), weights(spark, [])).collect()
        == []
    )
