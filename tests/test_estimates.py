"""Tests that approximate results stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import count_if, length

from leadline.operators.sketches import build_bloom_filter, might_contain
from leadline.plans import traffic, word_streams
from leadline.plans.inputs_sql import ARCHIVE_CTE, QUOTES_CTE, WORDS_CTE, utc_date_sql
from leadline.plans.word_streams_sql import LONG_WORD_COUNTS
from leadline.sources.tables import VersionedTable
from tests.logs import append_log_file, record, rows, run_sql


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_is_percentile(value, pct, count, values):
    values = np.array(values)
    assert count == len(values) and value in values
    assert 100 * np.mean(values < value) <= pct + 0.5
    assert 100 * np.mean(values <= value) >= pct - 0.5


def assert_finds_frequent_words(spark, data_dir, **query_kwargs):
    counts = dict(get_exact_rows(LONG_WORD_COUNTS, data_dir))
    total = sum(counts.values())
    actual = rows(word_streams.frequent_words_approx(spark, data_dir, **query_kwargs))
    assert {word for word, _, _ in actual} >= {
        w for w, n in counts.items() if n >= total / 1000
    }
    for word, estimate, reported_total in actual:
        assert reported_total == total
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])


def test_store_growth_is_within_five_percent(spark, data_dir):
    keys = defaultdict(list)
    for store, day, key in get_exact_rows(
        f"""WITH {WORDS_CTE}, {QUOTES_CTE}
        SELECT 'words', {utc_date_sql("ts_ms")}, word FROM long_words
        UNION ALL SELECT 'users', {utc_date_sql("ts_ms")}, user_id FROM quotes WHERE user_id NOT NULL""",
        data_dir,
    ):
        keys[store, day].append(key)

    actual = rows(traffic.approx_store_growth(spark, data_dir))
    cumulative_keys = defaultdict(set)
    assert [row[:2] for row in actual] == sorted(keys)
    for store, day, input_count, daily_distinct, total_distinct in actual:
        cumulative_keys[store].update(keys[store, day])
        assert input_count == len(keys[store, day])
        assert daily_distinct == pytest.approx(
            len(set(keys[store, day])), rel=0.05, abs=2
        )
        assert total_distinct == pytest.approx(
            len(cumulative_keys[store]), rel=0.05, abs=2
        )


def test_gap_percentiles_are_within_half_a_percent(spark, at_scale, data_dir):
    sql = f"""WITH {QUOTES_CTE}
        SELECT ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, seq) AS gap
        FROM quotes WHERE user_id IS NOT NULL QUALIFY gap IS NOT NULL"""
    gaps = [gap for (gap,) in get_exact_rows(sql, data_dir)]
    actual = rows(traffic.repeat_gap_quantiles(spark, data_dir))
    assert [pct for pct, _, _ in actual] == [10, 25, 50, 75, 90, 99]
    for pct, count, gap_ms in actual:
        assert_is_percentile(gap_ms, pct, count, gaps)


def test_lag_percentiles_are_within_half_a_percent(spark, data_dir):
    lags = defaultdict(list)
    for log in ("quotes_created", "contact_details", "text_lines"):
        sql = f"""SELECT {utc_date_sql("epoch_ms(ts)")}, epoch_ms(ts) - epoch_ms(sent_at)
            FROM {log} WHERE sent_at IS NOT NULL"""
        for day, lag in get_exact_rows(sql, data_dir):
            lags[log, day].append(lag)

    actual = rows(traffic.arrival_lag_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, pct) for key in sorted(lags) for pct in (50, 95, 99)
    ]
    for log, day, pct, count, lag_ms in actual:
        assert_is_percentile(lag_ms, pct, count, lags[log, day])


def test_frequent_words_are_all_found_and_rare_ones_are_not(spark, data_dir):
    assert_finds_frequent_words(spark, data_dir)


def test_word_sketch_size_is_bounded_for_large_vocabulary(spark, tmp_path):
    lines = [
        record(
            i, None, " ".join([f"common{i % 40}", *(f"rare{i}_{n}" for n in range(19))])
        )
        for i in range(10_000)
    ]
    append_log_file(tmp_path / "text_lines.parquet", lines)
    assert_finds_frequent_words(spark, str(tmp_path), work_dir=f"{tmp_path}/work")
    summary_df = VersionedTable(spark, f"{tmp_path}/work/output").read()
    assert summary_df.select(length("sketch.sketch")).first()[0] < 400_000


def test_seen_user_filter_has_no_false_negatives(spark, data_dir):
    sql = f"""WITH {QUOTES_CTE}, {ARCHIVE_CTE}
        SELECT user_id, count(*), user_id IN (SELECT user_id FROM archive WHERE user_id NOT NULL)
        FROM quotes WHERE user_id IS NOT NULL GROUP BY user_id"""
    expected = sorted(get_exact_rows(sql, data_dir))
    actual = rows(traffic.seen_user_filter(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(row[2] for row, expected_row in zip(actual, expected) if expected_row[2])
    false_positive_flags = [
        row[2] for row, expected_row in zip(actual, expected) if not expected_row[2]
    ]
    assert sum(false_positive_flags) <= max(5, len(false_positive_flags) / 100)


def test_saved_bloom_filter_is_small_with_few_false_positives(spark, tmp_path):
    users_df = spark.range(200_000).selectExpr(
        "id < 100000 AS known", "string(id) AS user_id"
    )
    bloom_filter_df = VersionedTable(spark, str(tmp_path)).replace(
        build_bloom_filter(users_df.filter("known"), "user_id")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 100_000
    )
    membership_df = might_contain(users_df, "user_id", bloom_filter_df, "seen")
    positive_counts = dict(rows(membership_df.groupBy("known").agg(count_if("seen"))))
    assert positive_counts[True] == 100_000 and positive_counts[False] < 100
