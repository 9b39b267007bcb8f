"""Tests that suffix-array repeat detection and removal match brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadline.llm import queries, repeats
from leadline.llm.repeats import (
    remove_repeats,
    drop_repeated_passages,
    find_repeat_groups,
)
from leadline.llm.segments import split_into_segments
from leadline.llm.suffix_array import find_maximal_repeats
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.logs import rows


def byte_strings(min_size, max_size):
    return st.lists(
        st.sampled_from([0, 1, 255]), min_size=min_size, max_size=max_size
    ).map(bytes)


def sliding_windows(data, width):
    return [data[offset : offset + width] for offset in range(len(data) - width + 1)]


def brute_force_remove_repeats(texts, width):
    """Return the remaining bytes and removed (offset, length) spans for each document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for offset, window in enumerate(sliding_windows(data, width)):
            if window in seen:
                mask[offset : offset + width] = b"\1" * width
        seen.update(sliding_windows(data, width))
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"\1+", mask)]
        result[doc_id] = (
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            spans,
        )
    return result


def generate_overlapping_texts(count):
    """Generate texts with partly or fully shared passages, periodic text and exact duplicates."""
    rng = random.Random(2)
    passages = [generate_text(seed, 40) for seed in range(4)] + [
        "ab" * 90,
        "\0" * 80,
        "é" * 60,
    ]

    def generate_fragment():
        passage = rng.choice(passages)[rng.choice([0, rng.randrange(60)]) :]
        return passage[: rng.choice([49, 50, 51, 300])] + generate_text(
            rng.random(), rng.randrange(12)
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(4)))
        for _ in range(count)
    ]
    return list(zip(rng.sample(range(-500, 500), count + 20), texts + texts[:5] * 4))


@settings(deadline=None)
@given(st.lists(byte_strings(0, 60), min_size=1), st.integers(1, 30))
def test_segments_cover_each_window_once_with_consistent_anchors(texts, width):
    anchors, covered = defaultdict(set), []
    for text_index, start, length, anchor in zip(
        *split_into_segments(pa.array(texts), width)
    ):
        for offset, window in enumerate(
            sliding_windows(texts[text_index][start : start + length], width), start
        ):
            anchors[window].add(anchor)
            covered.append((text_index, offset))
    assert covered == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


@settings(deadline=None)
@given(st.dictionaries(byte_strings(3, 9), st.booleans(), min_size=1))
def test_finds_every_maximal_repeat_with_all_occurrences(is_duplicated):
    strings = list(is_duplicated)
    occurrences = defaultdict(list)
    for index, string in enumerate(strings):
        for copy in range(1 + is_duplicated[string]):
            padded = [(index, copy), *string, (index, copy)]
            for length in range(3, len(string) + 1):
                for offset, substring in enumerate(sliding_windows(string, length)):
                    occurrences[substring].append(
                        (
                            (index, offset, length),
                            padded[offset],
                            padded[offset + length + 1],
                        )
                    )
    expected = [
        sorted(set(spans))
        for spans, before, after in (zip(*matches) for matches in occurrences.values())
        if len(set(before)) > 1 and len(set(after)) > 1
    ]
    groups = defaultdict(list)
    actual = find_maximal_repeats(
        pa.array(strings), np.array([*is_duplicated.values()]), 3
    )
    for repeat_id, *span in zip(*actual):
        groups[repeat_id].append(tuple(span))
    assert sorted(map(sorted, groups.values())) == sorted(expected)


@pytest.mark.parametrize("width, segments_per_anchor", [(50, 4096), (50, 5), (9, 20)])
def test_removal_matches_brute_force(
    spark, at_scale, monkeypatch, width, segments_per_anchor
):
    monkeypatch.setattr(repeats, "SLAB_BYTES", 2**13)
    monkeypatch.setattr(repeats, "SEGMENTS_SORTED_AT_ONCE", 16)
    texts = generate_overlapping_texts(200)
    actual = remove_repeats(
        documents(spark, texts), width, segments_per_anchor
    ).collect()
    assert {
        row.doc_id: (row.kept, row.removed) for row in actual
    } == brute_force_remove_repeats(texts, width)


def brute_force_maximal_groups(texts, width):
    """Find maximal repeats by splitting groups on the next byte while they span multiple docs."""
    data = {n: text.encode() for n, text in texts}
    occurrences = defaultdict(list)
    result = []
    for doc_id, text in sorted(data.items()):
        for offset, window in enumerate(sliding_windows(text, width)):
            occurrences[window].append((doc_id, offset))
    stack = [(width, members) for members in occurrences.values()]
    while stack:
        length, members = stack.pop()
        if len(dict(members)) > 1:
            by_next_byte = defaultdict(list)
            for n, offset in members:
                by_next_byte[
                    data[n][offset + length : offset + length + 1] or n
                ].append((n, offset))
            if (
                len(by_next_byte) > 1
                and len({data[n][offset - 1 : offset] or n for n, offset in members})
                > 1
            ):
                result += [(*members[0], length, *member) for member in members]
            stack += [(length + 1, subgroup) for subgroup in by_next_byte.values()]
    return sorted(result)


@pytest.mark.parametrize("segments_per_anchor", [4096, 8, 0])
def test_repeat_groups_match_brute_force(spark, segments_per_anchor):
    passage = generate_text("long passage", 2000).replace("é", "e")[:5000]
    known_repeats = [(n, f"{n}{passage}{n % 10}") for n in (601, 602, 603)] + [
        (604, passage[900:990])
    ]
    texts = generate_overlapping_texts(12)[:17] + known_repeats
    actual = rows(
        find_repeat_groups(
            documents(spark, texts), segments_per_anchor=segments_per_anchor
        )
    )
    assert actual == brute_force_maximal_groups(texts, 50)
    assert [row[2:4] for row in actual if row[0] == 601] == [
        *((5000, n) for n in (601, 602, 603)),
        *((90, n) for n in (601, 602, 603, 604)),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = rows(queries.table(spark, sample_dir, "documents"), "doc_id", "text")
    expected = []
    for doc_id, (remaining, spans) in brute_force_remove_repeats(texts, 50).items():
        num_removed = sum(length for _, length in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + num_removed, num_removed, len(spans), digest)
        )
    assert rows(queries.repeated_passages(spark, sample_dir)) == expected


def test_removal_drops_partial_characters_and_emptied_documents(spark):
    passage = "p" + generate_text(0, 20)
    texts = [
        (1, passage + "é"),
        (2, "one " + passage + "è two"),
        (3, f" {passage} "),
        (4, ""),
    ]
    deduplicated = drop_repeated_passages(documents(spark, texts))
    assert rows(deduplicated) == [texts[0], (2, "one  two"), (4, "")]


def test_handles_edge_case_rows(spark):
    actual = remove_repeats(
        add_conflicting_columns(documents(spark, make_edge_case_rows()), "spans", "cut")
    ).collect()
    assert len(actual) == len(make_edge_case_rows()) - 2
    assert all(
        row.kept == (row.text or "").encode() and row.spans == "mine" for row in actual
    )


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []


def test_removal_does_not_merge_partial_characters_or_drop_unrelated_ones(spark):
    # Synthetic case: the characters around the passage match only in the UTF-8 byte adjacent to it,
    # and the two bytes left after removal would decode as a different valid character.
    passage = "a passage that is long enough to count as one that is repeated"
    texts = [(1, f"\u0129{passage}\u00e0"), (2, f"\ufffd x\u00e9{passage}\u00fcy")]
    assert rows(drop_repeated_passages(documents(spark, texts))) == [
        texts[0],
        (2, "\ufffd xy"),
    ]


def test_removal_udf_appears_once_in_query_plan(spark, capsys):
    drop_repeated_passages(documents(spark, [(1, "a text")])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
