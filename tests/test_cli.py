"""Tests for the command-line interface. All records are synthetic."""

import os
import signal
import threading
import time

import pytest

from leadline.cli import STREAM_JOBS, main, parse_topic
from leadline.sources.tables import VersionedTable
from leadline.sources.topics import KafkaTopic, FolderTopic
from leadline.streaming.job import request_stop
from tests.logs import contact, append_log_file, quote, record, rows

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture
def topics(spark, tmp_path):
    append_log_file(tmp_path / "text_lines", [record(0, "sender", "a string")])
    append_log_file(
        tmp_path / "quotes_created", [quote(0, "1"), quote(58, "2"), quote(60, "3")]
    )
    append_log_file(tmp_path / "contact_details", [contact(0, "1"), contact(0, "2")])
    return tmp_path


def build_lead_input_args(topics_dir):
    return [
        f"--quotes={topics_dir}/quotes_created",
        f"--contacts={topics_dir}/contact_details",
    ]


@pytest.mark.parametrize(
    "command", [*STREAM_JOBS, "application", "stop", "state", "backfill", "query"]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_parse_topic_accepts_path_or_kafka_uri():
    assert parse_topic("hdfs://logs/lines", 5) == FolderTopic("hdfs://logs/lines", 5)
    assert parse_topic("kafka://a:1,b:2/lines", 5) == KafkaTopic("a:1,b:2", "lines", 5)
    with pytest.raises(ValueError):
        parse_topic("kafka://a:1")


def test_job_accepts_paths_and_options(spark, topics):
    path_args = [f"--output={topics}/out", f"--checkpoint={topics}/checkpoint"]
    main(
        [
            "delayed-leads",
            *build_lead_input_args(topics),
            *path_args,
            "--hold-ms=1000",
            "--drain",
        ]
    )
    assert rows(spark.read.parquet(f"{topics}/out"), "record_key") == [("1",), ("2",)]


def test_job_with_new_checkpoint_restores_state_from_changelog(spark, topics):
    first_run_args = [f"--output={topics}/log/run=1", f"--checkpoint={topics}/lost"]
    main(["ledger-updates", *build_lead_input_args(topics), *first_run_args, "--drain"])
    append_log_file(topics / "later", [quote(70, "1")])
    new_input_args = [
        f"--quotes={topics}/later",
        f"--contacts={topics}/contact_details",
    ]
    second_run_args = [f"--output={topics}/log/run=2", f"--checkpoint={topics}/new"]
    main(
        [
            "ledger-updates",
            *new_input_args,
            *second_run_args,
            f"--restore-from={topics}/log",
            "--drain",
        ]
    )
    changelog = rows(spark.read.parquet(f"{topics}/log"), "run", "record_key", "fresh")
    assert changelog == [(1, "1", True), (1, "2", True), (2, "1", False)]


def test_state_command_reads_batch_snapshot_or_changes(spark, topics):
    checkpoint_arg = f"--checkpoint={topics}/checkpoint"
    output_arg = f"--output={topics}/out"
    for new_quotes in ([], [quote(70, "1")]):
        append_log_file(topics / "quotes_created", new_quotes)
        main(
            [
                "deduplicated-leads",
                *build_lead_input_args(topics),
                output_arg,
                checkpoint_arg,
                "--drain",
            ]
        )
    expected = {
        "--batch=0": [("1", 0), ("2", 0)],
        "--changed-since=0": [("1", 1)],
        "--writes-since=-1": [("1", 0), ("1", 1), ("2", 0)],
    }
    for index, (option, expected_rows) in enumerate(expected.items()):
        main(["state", checkpoint_arg, option, f"--output={topics}/{index}"])
        state_df = spark.read.parquet(f"{topics}/{index}")
        assert rows(state_df, "user_id", "deduplicated_number") == expected_rows


def test_batch_limit_applies_to_quotes_but_not_contacts(spark, topics):
    append_log_file(topics / "quotes_created", [quote(70, "1")])
    append_log_file(topics / "contact_details", [contact(1, "3")])
    path_args = [f"--output={topics}/out", f"--checkpoint={topics}/checkpoint"]
    main(
        [
            "enriched-leads",
            *build_lead_input_args(topics),
            *path_args,
            "--batch-limit=1",
            "--drain",
        ]
    )
    assert rows(spark.read.parquet(f"{topics}/out").groupBy("commit").count()) == [
        (0, 3),
        (1, 1),
    ]


def test_job_shuts_down_gracefully_on_sigterm(spark, topics):
    def terminate_after_first_batch():
        deadline = time.monotonic() + 120
        while not (topics / "out/commit=0").exists():
            if time.monotonic() > deadline:
                return
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    path_args = [f"--output={topics}/out", f"--checkpoint={topics}/checkpoint"]
    main(["long-words", f"--lines={topics}/text_lines", *path_args])
    assert spark.streams.active == []
    assert (topics / "checkpoint/words/commits/0").exists()


def test_application_with_same_id_resumes_from_checkpoint(spark, topics):
    command = [
        "application",
        "--id=one",
        f"--topics={topics}",
        f"--checkpoints={topics}",
        "--drain",
    ]
    main(command)
    append_log_file(topics / "text_lines", [record(1, None, "a filter")])
    main(command)
    words_df = spark.read.parquet(f"{topics}/long_words")
    assert rows(words_df, "record_key", "payload") == [
        ("sender", "string"),
        (None, "filter"),
    ]
    assert rows(spark.read.parquet(f"{topics}/contact_requests"), "record_key") == [
        ("1",)
    ]


def test_application_releases_single_lead_without_further_input(spark, tmp_path):
    append_log_file(tmp_path / "text_lines", [])
    append_log_file(tmp_path / "quotes_created", [quote(0, "1")])
    append_log_file(tmp_path / "contact_details", [contact(0, "1")])

    def stop_after_release():
        deadline = time.monotonic() + 90
        while (
            not any(tmp_path.glob("contact_requests/commit=*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        request_stop(spark, f"{tmp_path}/one/long_words")

    threading.Thread(target=stop_after_release, daemon=True).start()
    path_args = [f"--topics={tmp_path}", f"--checkpoints={tmp_path}"]
    main(
        [
            "application",
            "--id=one",
            *path_args,
            "--hold-ms=1500",
            "--batch-limit=1",
            "--strict",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/contact_requests"), "record_key") == [
        ("1",)
    ]


def test_application_rejects_drain_with_wall_clock(topics):
    with pytest.raises(SystemExit, match="--drain"):
        main(
            ["application", "--id=one", f"--topics={topics}", "--wall-clock", "--drain"]
        )


def test_backfill_accepts_hold_ms_and_as_of_options(spark, topics):
    options = ["--hold-ms=5000", "--as-of=2024-01-01 00:02"]
    main(
        ["backfill", *build_lead_input_args(topics), f"--output={topics}/out", *options]
    )
    assert rows(VersionedTable(spark, f"{topics}/out/released").read(), "user_id") == [
        ("1",),
        ("2",),
    ]


def test_query_runs_by_name_with_query_specific_options(spark, tmp_path):
    append_log_file(
        tmp_path / "text_lines.parquet", [record(0, "sender", "string filter string")]
    )
    path_args = [f"--data-dir={tmp_path}", f"--output={tmp_path}/out"]
    main(["query", "top_words_by_sender", *path_args, "--top=1"])
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "word") == [("string",)]
