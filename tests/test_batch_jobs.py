"""Tests that scheduled batch jobs are idempotent. All records are synthetic."""

import json

import pytest

from leadline.batch.backfill import backfill_leads
from leadline.batch.erasure import erase_deleted_users
from leadline.batch.merges import (
    DailyWordCounts,
    WeeklyLeadDeduplicator,
    merge_contacts,
    list_arrival_weeks,
)
from leadline.batch.sweep import RequestSweeper
from leadline.functions.times import DAY_MS, WEEK_MS
from leadline.operators.contacts import contact_records, contact_writes
from leadline.operators.requests import request_records, compact_changelog
from leadline.operators.validation import MalformedRecordError
from leadline.plans.payloads import rekey_requests
from leadline.sources.tables import VersionedTable
from tests.logs import START_MS, contact, append_log_file, quote, record, rows

DAY_SECONDS = 86_400


@pytest.fixture
def log(spark, tmp_path_factory):
    return lambda *records: append_log_file(
        tmp_path_factory.mktemp("log"), list(records)
    ).read(spark)


def test_backfill_splits_released_and_held_leads_and_rerun_overwrites_both(
    spark, log, tmp_path
):
    quotes_df = log(
        *(quote(seconds, "1") for seconds in (0, 10, 50, 60)), quote(55, "2")
    )
    contacts_df = log(contact(99, "1"), contact(99, "2"), record(99, "3", "{bad"))
    released, held, quarantine = (
        VersionedTable(spark, f"{tmp_path}/{name}")
        for name in ("released", "held", "quarantine")
    )

    backfill_leads(quotes_df, contacts_df, str(tmp_path))
    assert rows(released.read(), "user_id", "deduplicated_number") == [("1", 2)]
    assert rows(held.read(), "user_id") == [("2",)]
    assert rows(quarantine.read(), "payload") == [("{bad",)]
    assert (tmp_path / "released/commit=0/due_day=2024-01-01").is_dir()

    backfill_leads(quotes_df, contacts_df, str(tmp_path), as_of_ms=START_MS + 20_000)
    assert rows(released.read()) == []
    assert rows(held.read(), "user_id", "deduplicated_number") == [("1", 1)]
    assert rows(spark.read.parquet(f"{tmp_path}/held"), "user_id") == [("1",)]

    with pytest.raises(MalformedRecordError):
        backfill_leads(quotes_df, contacts_df, str(tmp_path), strict=True)


def test_merge_contacts_is_idempotent(spark, log, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    merge_contacts(table, log(contact(0, "1"), contact(0, "2"), contact(0, "3")))
    changes_df = log(contact(5, "1", "Bo"), record(5, "2", None), contact(5, "4", "Cy"))
    for _ in range(2):
        merged_df = merge_contacts(table, changes_df)
        assert rows(merged_df, "record_key", "name") == [
            ("1", "Bo"),
            ("3", "Ada"),
            ("4", "Cy"),
        ]


def test_weekly_merge_is_idempotent_and_rejects_out_of_order_weeks(
    spark, log, tmp_path
):
    quotes_df = log(
        quote(0, "1"),
        quote(14 * DAY_SECONDS, "1"),
        quote(21 * DAY_SECONDS - 0.001, "2"),
    )
    writes_df = contact_writes(contact_records(log(contact(0, "1"), contact(0, "2"))))
    deduplicator = WeeklyLeadDeduplicator(
        spark, f"{tmp_path}/ledger", f"{tmp_path}/leads"
    )
    assert list_arrival_weeks(quotes_df) == [START_MS, START_MS + 2 * WEEK_MS]

    for week_start_ms in list_arrival_weeks(quotes_df) * 2:
        deduplicator.merge_week(quotes_df, writes_df, week_start_ms)
    assert rows(deduplicator.read(), "user_id", "deduplicated_number") == [
        ("1", 1),
        ("2", 0),
    ]
    assert rows(request_records(deduplicator.leads.read_all()), "user_id") == [
        ("1",),
        ("2",),
    ]
    with pytest.raises(ValueError, match="later load"):
        deduplicator.merge_week(quotes_df, writes_df, START_MS + WEEK_MS)


def test_remerging_week_with_new_quotes_does_not_duplicate_leads(spark, log, tmp_path):
    quotes = [quote(0, "1"), quote(DAY_SECONDS, "1"), quote(DAY_SECONDS, "2")]
    writes_df = contact_writes(contact_records(log(contact(0, "1"), contact(0, "2"))))
    deduplicator = WeeklyLeadDeduplicator(
        spark, f"{tmp_path}/ledger", f"{tmp_path}/leads"
    )
    for available_quotes in (quotes[:1], quotes):
        deduplicator.merge_week(log(*available_quotes), writes_df, START_MS)
    assert rows(deduplicator.read(), "user_id", "deduplicated_number") == [
        ("1", 1),
        ("2", 0),
    ]
    assert rows(request_records(deduplicator.leads.read_all()), "user_id") == [
        ("1",),
        ("2",),
    ]


def test_late_arriving_line_updates_only_its_day_partition(spark, log, tmp_path):
    lines_df = log(
        record(0, None, "string"),
        record(6 * DAY_SECONDS, None, "string"),
        record(7 * DAY_SECONDS, None, "string", sent_at=START_MS + 6 * DAY_MS),
    )
    counts = DailyWordCounts(spark, str(tmp_path))
    for week_start_ms in list_arrival_weeks(lines_df) * 2:
        counts.load_week(lines_df, week_start_ms)
    assert [(day.day, *rest) for day, *rest in rows(counts.read())] == [
        (1, "string", 1, 1),
        (7, "string", 2, 2),
    ]
    second_commit_dir = tmp_path / f"commit={START_MS + WEEK_MS}"
    assert [path.name for path in second_commit_dir.glob("day=*")] == ["day=2024-01-07"]


def test_sweep_publishes_due_requests_exactly_once_after_crash(
    spark, log, tmp_path, monkeypatch
):
    sweeper = RequestSweeper(spark, f"{tmp_path}/table", f"{tmp_path}/published")
    due_times = {"1": 99, "2": 100, "3": None}
    changelog_df = log(
        *(
            record(0, user, {"scheduledAt": due_at})
            for user, due_at in due_times.items()
        )
    )
    sweeper.load(compact_changelog(changelog_df))
    assert rows(sweeper.sweep(100), "user_id", "forwarded") == [("1", True)]
    assert rows(sweeper.sweep(100)) == []

    original_write = sweeper.published.write

    def fail_on_new_sweeps(records_df, version):
        if version not in sweeper.published.numbers():
            raise OSError("the output is unreachable")
        return original_write(records_df, version)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sweeper.published, "write", fail_on_new_sweeps)
        sweeper.sweep(101)
    assert rows(sweeper.sweep(102)) == []
    assert rows(sweeper.published.read_all(), "record_key") == [("1",), ("2",)]


def test_erasure_removes_contact_details_only_for_currently_deleted_users(
    spark, log, tmp_path, caplog
):
    def make_request(user):
        return {"userId": user, "contactDetails": {"name": "Ada"}, "fresh": True}

    users = ("back", "gone", "unknown")
    archive_df = log(
        *(record(0, user, make_request(user)) for user in users),
        record(0, "cut", '{"name":"A'),
    )
    changes = [record(1, "gone", None), record(1, "back", None), contact(2, "back")]
    writes_df = contact_writes(contact_records(log(*changes)))
    output_table = VersionedTable(spark, str(tmp_path))

    redacted_df = erase_deleted_users(archive_df, writes_df, output_table)
    assert [
        json.loads(payload) for _, payload in rows(redacted_df, "record_key", "payload")
    ] == [
        make_request("back"),
        {"userId": "gone", "fresh": True},
        make_request("unknown"),
    ]
    assert rows(redacted_df) == rows(
        erase_deleted_users(redacted_df, writes_df, output_table)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["commit=1"]

    erase_deleted_users(archive_df, writes_df, VersionedTable(spark, str(tmp_path)))
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert f"{tmp_path}/_retired-1 is deleted" in caplog.text


def test_rekeyed_files_are_sorted_by_user_and_position(
    spark, at_scale, awkward_dir, tmp_path
):
    rekey_requests(spark, awkward_dir, work_dir=str(tmp_path))
    files = sorted(str(file) for file in tmp_path.rglob("part-*.parquet"))
    sort_keys = [
        (row.record_key, row.user_pos)
        for f in files
        for row in spark.read.parquet(f).collect()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)
