"""Tests for draining large backlogs in the lead jobs. All records are synthetic."""

import random

import pyarrow.parquet as pq

from leadline.operators.requests import request_records
from leadline.plans.lead_streams_sql import DELAYED_LEADS
from leadline.sources.topics import KafkaTopic, FolderTopic, TimeRangeTopic
from leadline.streaming import leads
from leadline.streaming.leads import DelayedLeads, EnrichedLeads
from leadline.streaming.matching import INTAKE_QUERY
from tests.awkward_logs import generate_edge_case_logs
from tests.logs import (
    START_MS,
    assert_matches_sql,
    contact,
    delete_last_commits,
    published,
    quote,
    record,
    rows,
    run_sql,
)


def make_backlog_padding():
    """Generate 10 MB of quotes with no user ID to push any input over the backlog threshold."""
    rng = random.Random(0)
    return [record(0, None, {"note": rng.randbytes(5_000).hex()}) for _ in range(1_000)]


def get_contact_state_users(job):
    state_df = job.spark.read.format("statestore").load(
        job.query_checkpoint(INTAKE_QUERY)
    )
    return [user for (user,) in rows(state_df, "key.record_key")]


def test_quotes_use_state_store_lookups_only_in_small_drains(lead_job):
    quotes = [quote(1, "known"), quote(1, "in backlog"), *make_backlog_padding()]
    job = lead_job(EnrichedLeads, quotes, [contact(0, "known")])
    assert published(job, "user_id") == [("known",)]
    assert get_contact_state_users(job) == ["known"]

    job = lead_job(EnrichedLeads, [quote(2, "known"), quote(2, "later")])
    assert published(job, "user_id") == [("known",)] * 2
    assert get_contact_state_users(job) == ["known", "later"]


def test_rate_limited_input_is_not_a_backlog(lead_job):
    job = lead_job(EnrichedLeads)
    assert job._is_backlog(2**30)
    file_topic = FolderTopic(job.quotes.path, files_per_batch=1)
    for limited_topic in (
        file_topic,
        TimeRangeTopic(file_topic),
        KafkaTopic("nowhere", "quotes", 10),
    ):
        job.quotes = limited_topic
        assert not job._is_backlog(2**30)


def test_resumes_and_replays_across_backlogs_and_small_drains(lead_job, tmp_path):
    def append_and_drain(quote_times, names_by_time, extra_quotes=()):
        quotes = [quote(seconds, "1", offers=seconds) for seconds in quote_times]
        contacts = [
            contact(seconds, "1", name) for seconds, name in names_by_time.items()
        ]
        job = lead_job(EnrichedLeads, [*quotes, *extra_quotes], contacts)
        return published(job, "quotes_number", "name")

    append_and_drain([5], {1: "A", 10: "B"}, make_backlog_padding())
    append_and_drain([15, 25], {20: "C"})
    delete_last_commits(tmp_path)
    append_and_drain([0, 6, 26, 35], {30: "D"}, make_backlog_padding())
    delete_last_commits(tmp_path)
    actual = append_and_drain([16, 36, 45], {40: "E"})
    assert actual == list(zip([5, 6, 15, 16, 25, 26, 35, 36, 45], "AABBCCDDE"))


def test_leads_released_across_two_backlogs_match_sql(
    spark, lead_job, at_scale, awkward_dir
):
    logs = generate_edge_case_logs()
    for is_early in (True, False):
        quotes, contacts = (
            [row for row in logs[name] if (row["ts"] < START_MS + 30_000) == is_early]
            for name in ("quotes_created", "contact_details")
        )
        job = lead_job(DelayedLeads, quotes + make_backlog_padding(), contacts)
        job.drain()
    columns = run_sql(DELAYED_LEADS, awkward_dir).schema.names
    released_df = request_records(job.output.read(spark)).select(*columns)
    assert assert_matches_sql(released_df, DELAYED_LEADS, awkward_dir) > 0


def test_release_recounts_only_users_with_later_duplicates(
    lead_job, at_scale, monkeypatch
):
    recounted_users = []
    original_repeats_by = leads.repeats_by

    def spy_repeats_by(ledger_df, later_df, *args):
        recounted_users.append(
            [set(rows(df, "user_id")) for df in (ledger_df, later_df)]
        )
        return original_repeats_by(ledger_df, later_df, *args)

    monkeypatch.setattr(leads, "repeats_by", spy_repeats_by)
    quote_times = {"back": (0, 9, 60), "quiet": (0, 9), "held": (60, 61)}
    quotes = [
        quote(seconds, user) for user in quote_times for seconds in quote_times[user]
    ]
    job = lead_job(DelayedLeads, quotes, [contact(0, user) for user in quote_times])
    assert published(job, "user_id", "deduplicated_number") == [
        ("back", 1),
        ("quiet", 1),
    ]
    assert recounted_users == [[{("back",)}] * 2]


def test_single_task_output_has_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    records_df = spark.range(300_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS payload"
    )
    FolderTopic(str(tmp_path)).publish(records_df, 0)
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).num_row_groups > 1
