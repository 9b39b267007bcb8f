"""Tests that every query with reference SQL returns the same rows as DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from leadline.plans.catalog import queries_by_name
from leadline.plans.inputs_sql import LEADS_CTE
from tests.awkward_logs import DAY_SECONDS, generate_edge_case_logs
from tests.logs import (
    START_MS,
    as_if_large,
    assert_matches_sql,
    append_log_file,
    delete_last_commits,
    setting,
)

QUERIES = queries_by_name()
LIVE_LOGS = ("quotes_created", "contact_details", "text_lines")

# Jobs that can be stopped and resumed with additional input.
RESUMABLE_QUERIES = (
    "long_words",
    "long_word_counts",
    "long_word_counts_takeover",
    "state_lookup",
    "count_by_value",
    "first_seen_words",
    "hourly_word_counts",
    "line_log_archive",
    "contacts_upsert_stream",
    "contact_change_feed",
    "enriched_leads",
    "deduplicated_leads",
    "ledger_updates",
    "delayed_leads",
    "delayed_leads_takeover",
    "state_snapshot",
    "leads_with_expiry",
    "debounced_leads",
    "missed_quote_recovery",
    "broker_topic_jobs",
    "quote_flood_alerts",
    "text_sink",
    "event_sink",
    "word_counts_merge",
    "ledger_merge",
)


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


EXACT_QUERIES = [name for name in QUERIES if get_reference_sql(name)]
SINGLE_RUN_QUERIES = [
    name
    for name in EXACT_QUERIES
    if name not in (*RESUMABLE_QUERIES, "document_word_counts")
]


def run_comparisons_in_parallel(request, compare):
    """Run the comparison for each selected test and return the futures keyed by query name.

    Comparisons run concurrently because small jobs leave most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    def compare(name):
        return assert_matches_sql(
            QUERIES[name](spark, sample_dir), get_reference_sql(name), sample_dir
        )

    return run_comparisons_in_parallel(request, compare)


@pytest.fixture(scope="module")
def on_awkward_logs(request, spark, awkward_dir):
    def compare(name):
        return assert_matches_sql(
            QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )

    with as_if_large(spark):
        return run_comparisons_in_parallel(request, compare)


@pytest.fixture(scope="module")
def in_three_runs(request, spark, tmp_path_factory):
    """Process the logs in three runs, split within hold periods, sessions and tied timestamps."""
    logs = generate_edge_case_logs()
    base_dir = tmp_path_factory.mktemp("runs")

    def get_run_index(log, record):
        position = (record["ts"], log != "contact_details", record["seq"])
        boundaries = [
            (START_MS + seconds * 1000, True, 9_000)
            for seconds in (30, DAY_SECONDS + 100)
        ]
        return sum(position >= boundary for boundary in boundaries)

    def compare(name):
        data_dir = base_dir / name / "logs"
        work_dir = base_dir / name / "work"
        for log in logs.keys() - LIVE_LOGS:
            append_log_file(data_dir / f"{log}.parquet", logs[log])
        for run_index in range(3):
            for log in LIVE_LOGS:
                records = [
                    record
                    for record in logs[log]
                    if get_run_index(log, record) == run_index
                ]
                append_log_file(data_dir / f"{log}.parquet", records)
            result_df = QUERIES[name](spark, str(data_dir), work_dir=str(work_dir))
            if run_index == 1:
                delete_last_commits(work_dir)
        return assert_matches_sql(result_df, get_reference_sql(name), data_dir)

    with as_if_large(spark), setting(spark, "spark.sql.shuffle.partitions", "3"):
        return run_comparisons_in_parallel(request, compare)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_sample_logs(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", SINGLE_RUN_QUERIES)
def test_matches_sql_on_edge_case_logs_with_hot_key_slicing(on_awkward_logs, name):
    assert on_awkward_logs[name].result() > 0


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_stream_matches_sql_after_restart_and_crash_recovery(in_three_runs, name):
    assert in_three_runs[name].result() > 0


@pytest.mark.parametrize(
    "query", ["lookup_join_asof", "lookup_join_sent_time", "repeat_gap_quantiles"]
)
def test_hot_key_slicing_does_not_decode_logs_again(
    spark, at_scale, awkward_dir, capsys, query
):
    QUERIES[query](spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "_slice" in plan and "payload" not in plan


def test_contact_id_conflicts_does_not_broadcast_user_tables(
    spark, awkward_dir, capsys
):
    QUERIES["contact_id_conflicts"](spark, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_wall_clock_job_releases_each_joined_user_once_after_hold_period(
    spark, awkward_dir
):
    released_df = QUERIES["delayed_leads_wall_clock"](spark, awkward_dir, hold_ms=1_000)
    # The whole log is one batch, so every duplicate is counted before the release.
    sql = f"""WITH {LEADS_CTE}
        SELECT user_id, quotes_number, reference, name, telephone_number, true AS forwarded,
            count(*) OVER (PARTITION BY user_id) - 1 AS deduplicated_number
        FROM replayed QUALIFY earlier = 0"""
    without_timestamps_df = released_df.drop("scheduled_at_ms", "released_at_ms")
    assert assert_matches_sql(without_timestamps_df, sql, awkward_dir) > 0
    assert released_df.filter("released_at_ms <= scheduled_at_ms").isEmpty()
