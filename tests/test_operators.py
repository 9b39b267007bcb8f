"""Tests that compare keyed operators with brute-force results, with hot keys split into slices."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from leadline.operators import lookup
from leadline.operators.bursts import sessionize
from leadline.operators.components import connected_components
from leadline.operators.dedup import deduplicate_with_counts
from leadline.operators.expiry import deduplicate_with_ttl
from leadline.operators.lookup import (
    asof_join,
    count_events_after_deadline,
    lookup_join,
    prefilter_by_keys,
)
from leadline.operators.overlap import count_hourly_overlap
from leadline.operators.running import previous_row, row_count, with_running
from leadline.operators.skew import KeySlices
from leadline.schemas import ARRIVAL_ORDER
from tests.logs import rows, setting

KEY_COLUMNS = ["key"]
EVENT_SCHEMA = "key STRING, ts_ms BIGINT, seq BIGINT"


def generate_skewed_events(size, span_ms, seed):
    """Return events in arrival order. About a third have the key ``hot`` and a sixth a null key."""
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{n}" for n in range(30)]
    seq_numbers = rng.sample(range(-size, size), size)
    events = [(rng.choice(keys), rng.randrange(span_ms), seq) for seq in seq_numbers]
    return sorted(events, key=lambda event: event[1:])


@pytest.fixture
def tiny_arrow_batches(spark):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        yield


@pytest.mark.parametrize("time", ["id", "0L", "if(id < 190000, 5L, id)"])
def test_hot_key_slices_stay_small_regardless_of_timestamp_skew(spark, at_scale, time):
    events_df = spark.range(200_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        f"{time} AS ts_ms",
        "id AS seq",
    )
    slices = KeySlices.of(events_df, KEY_COLUMNS, ARRIVAL_ORDER)
    slice_sizes_df = events_df.groupBy("key", slices.slice_of_row()).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000 / 32
    assert len({boundary[0] for boundary in slices.cuts}) == 1


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_running(df, KEY_COLUMNS, ARRIVAL_ORDER, {"found": row_count()}),
        lambda df: asof_join(df, df, KEY_COLUMNS, "found"),
        lambda df: lookup_join(
            df, df.groupBy("key").agg(expr("1 AS found")), KEY_COLUMNS
        ),
    ],
    ids=["running", "asof_join", "lookup_join"],
)
def test_skewed_input_is_balanced_across_partitions(spark, at_scale, operator):
    events_df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key", "id AS ts_ms", "id AS seq"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = operator(events_df).select(
            "found", spark_partition_id().alias("task")
        )
        partition_sizes = [
            count for _, count in rows(result_df.groupBy("task").agg(F.count("found")))
        ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 120_000 / 5


def test_asof_join_plan_has_one_shuffle_and_no_join(spark, capsys):
    events_df = spark.range(9).selectExpr(
        "string(id) AS key", "id AS ts_ms", "id AS seq"
    )
    asof_join(events_df, events_df, KEY_COLUMNS, "version").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_small_table_is_not_sampled(spark):
    events_df = spark.range(5_000).selectExpr(
        "'hot' AS key", "id AS ts_ms", "id AS seq"
    )
    assert not KeySlices.of(events_df, KEY_COLUMNS, ARRIVAL_ORDER).cuts


POSITIONS = st.tuples(
    st.sampled_from(["a", "b", None]), st.integers(-2, 3), st.integers(0, 40)
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(POSITIONS, max_size=30, unique_by=lambda event: event[2]),
    cut_at=st.lists(POSITIONS, min_size=1, max_size=12),
)
def test_running_aggregates_are_independent_of_slice_boundaries(spark, events, cut_at):
    boundaries = rows(
        spark.createDataFrame(cut_at, EVENT_SCHEMA), xxhash64("key"), *ARRIVAL_ORDER
    )
    aggregates = {"place": row_count(), "before": previous_row(ARRIVAL_ORDER)}
    result_df = with_running(
        spark.createDataFrame(events, EVENT_SCHEMA),
        KEY_COLUMNS,
        ARRIVAL_ORDER,
        aggregates,
        KeySlices(KEY_COLUMNS, ARRIVAL_ORDER, boundaries),
    )

    expected, seqs_by_key = set(), {}
    for key, _, seq in sorted(events, key=lambda event: event[1:]):
        previous_seqs = seqs_by_key.setdefault(key, [None])
        expected.add((seq, len(previous_seqs), previous_seqs[-1]))
        previous_seqs.append(seq)
    assert Counter(rows(result_df, "seq", "place", "before.seq")) == Counter(expected)


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("version_count", [12, 1500])
def test_asof_join_finds_nearest_version(spark, at_scale, direction, version_count):
    events = generate_skewed_events(2000, 300, 1)
    versions = generate_skewed_events(version_count, 300, 2)
    input_dfs = (
        spark.createDataFrame(records, EVENT_SCHEMA) for records in (events, versions)
    )
    result_df = asof_join(*input_dfs, KEY_COLUMNS, "version", direction=direction)

    def find_nearest_seq(key, ts_ms):
        candidates = [
            version for version in versions if key is not None and version[0] == key
        ]
        if direction == "backward":
            return next(
                (
                    seq
                    for _, version_ms, seq in reversed(candidates)
                    if version_ms <= ts_ms
                ),
                None,
            )
        return next(
            (seq for _, version_ms, seq in candidates if version_ms > ts_ms), None
        )

    assert rows(result_df, "seq", "version.seq") == sorted(
        (s, find_nearest_seq(k, t)) for k, t, s in events
    )


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_keeps_null_timestamp_events_unmatched(spark, at_scale, direction):
    events_df = spark.range(3000).selectExpr(
        "'hot' AS key", "nullif(id % 4, 0) AS ts_ms", "id AS seq"
    )
    versions_df = spark.createDataFrame([("hot", None, 1), ("hot", 2, 2)], EVENT_SCHEMA)
    result_df = asof_join(
        events_df, versions_df, KEY_COLUMNS, "version", direction=direction
    )
    matching_timestamps = (2, 3) if direction == "backward" else (1,)
    assert rows(result_df.groupBy("ts_ms", "version.seq").count()) == [
        (ts_ms, 2 if ts_ms in matching_timestamps else None, 750)
        for ts_ms in (1, 2, 3, None)
    ]


def test_counts_events_strictly_after_each_deadline(spark, at_scale):
    events = generate_skewed_events(3000, 100, 3)
    deadlines = [
        (key, deadline)
        for key in ("absent", "hot", "k1")
        for deadline in (-1, 0, 50, 99)
    ]
    result_df = count_events_after_deadline(
        spark.createDataFrame(deadlines, "key STRING, at BIGINT"),
        spark.createDataFrame(events, EVENT_SCHEMA),
        KEY_COLUMNS,
        deadline="at",
        into="later",
    )
    assert rows(result_df) == [
        (key, deadline, sum(k == key and ts_ms > deadline for k, ts_ms, _ in events))
        for key, deadline in deadlines
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_does_not_duplicate_events(spark, at_scale, how):
    events = generate_skewed_events(3000, 100, 4)
    lookup_table = {"hot": 1, "k1": 2, "unused": 3, None: 4}
    result_df = lookup_join(
        spark.createDataFrame(events, EVENT_SCHEMA),
        spark.createDataFrame(list(lookup_table.items()), "key STRING, value INT"),
        KEY_COLUMNS,
        how,
    )
    matches = sorted((seq, key and lookup_table.get(key)) for key, _, seq in events)
    assert rows(result_df, "seq", "value") == [
        pair for pair in matches if pair[1] or how == "left"
    ]


@pytest.mark.parametrize("if_many", ["join", "keep_all"])
@pytest.mark.parametrize(("limit", "broadcasts"), [(3, True), (2, False)])
def test_prefilter_broadcasts_keys_only_within_limit(
    spark, at_scale, monkeypatch, capsys, limit, broadcasts, if_many
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", limit)
    events = generate_skewed_events(2000, 100, 5)
    keys_df = spark.createDataFrame([("hot",), ("hot",), ("k1",)], "key STRING")
    result_df = prefilter_by_keys(
        spark.createDataFrame(events, EVENT_SCHEMA), keys_df, KEY_COLUMNS, if_many
    )
    filtered = [event for event in events if event[0] in ("hot", "k1")]
    assert Counter(rows(result_df)) == Counter(
        filtered if broadcasts or if_many == "join" else events
    )
    result_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcasts


def test_deduplication_keeps_stored_row_over_late_arriving_older_row(spark):
    stored_df = deduplicate_with_counts(
        spark.createDataFrame([("a", 5, 1), ("a", 6, 2)], EVENT_SCHEMA), KEY_COLUMNS
    )
    late_df = spark.createDataFrame(
        [("a", 1, 3), ("b", 7, 5), ("b", 7, 4)], EVENT_SCHEMA
    )
    merged_df = deduplicate_with_counts(late_df, KEY_COLUMNS, stored=stored_df)
    assert rows(merged_df, "key", "seq", "deduplicated_number", "is_new") == [
        ("a", 1, 2, False),
        ("b", 4, 1, True),
    ]


def test_sessions_end_when_gap_exceeds_inactivity_timeout(spark):
    events = generate_skewed_events(900, 1000, 6)
    expected = []
    open_sessions = {}
    for key, ts_ms, seq in events:
        if key not in open_sessions or ts_ms - open_sessions[key][1] > 5:
            open_sessions[key] = [seq, ts_ms, 0]
            expected.append(open_sessions[key])
        open_sessions[key][1:] = ts_ms, open_sessions[key][2] + 1

    initial_sessions_df = sessionize(
        spark.createDataFrame(events[:400], EVENT_SCHEMA), KEY_COLUMNS, 5
    )
    result_df = sessionize(
        spark.createDataFrame(events[400:], EVENT_SCHEMA),
        KEY_COLUMNS,
        5,
        open_bursts=initial_sessions_df,
    )
    assert rows(result_df, "seq", "last_ms", "burst_size") == sorted(
        map(tuple, expected)
    )


@pytest.mark.parametrize("rows_per_period", [1, 3, 1000])
def test_ttl_deduplication_is_exact_regardless_of_rows_per_period(
    spark, rows_per_period
):
    events = generate_skewed_events(500, 160, 7)
    expected = []
    state_by_key = {}
    for key, ts_ms, seq in events:
        last_emitted_ms, emitted_count = state_by_key.get(key, (-1000, 0))
        if key is not None and ts_ms - last_emitted_ms > 20:
            state_by_key[key] = (ts_ms, emitted_count + 1)
            expected.append((seq, emitted_count + 1))

    events_df = spark.createDataFrame(events, EVENT_SCHEMA)
    result_df = deduplicate_with_ttl(
        events_df, KEY_COLUMNS, 20, rows_per_period=rows_per_period
    )
    assert rows(result_df, "seq", "pass_no") == sorted(expected)


def test_connected_components_handles_long_chains_and_high_degree_nodes(
    spark, at_scale, tiny_arrow_batches
):
    chain = random.Random(8).sample(range(1000, 1100), 100)
    star_edges = [(2999, leaf) for leaf in range(2000, 2999)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        (5, 6),
        (6, 5),
        (6, 7),
        (7, 5),
        (9, 9),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert rows(result_df, "node", "group_id", "group_size") == [
        (node, component[0], len(component))
        for component in (range(5, 8), range(1000, 1100), range(2000, 3000))
        for node in component
    ]


def test_overlap_includes_both_endpoints_and_intervals_from_previous_hour(spark):
    hour_ms = 3_600_000
    starts = [10, 50_010, 100_011, hour_ms - 50_000, hour_ms - 1, 3 * hour_ms - 50_001]
    intervals_df = spark.createDataFrame(
        [(s, s + 50_000) for s in starts], "start LONG, end LONG"
    )
    assert rows(count_hourly_overlap(intervals_df, "start", "end")) == [
        (0, 5, 2),
        (hour_ms, 0, 2),
        (2 * hour_ms, 1, 1),
    ]
