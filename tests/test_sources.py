"""Tests for table storage, topics and the shared directory."""

import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count_distinct

from leadline.functions.times import arrived_in_week
from leadline.session import get_shared_dir, get_work_dir
from leadline.sources import tables
from leadline.sources.tables import (
    Commits,
    KeyedTable,
    PartitionedTable,
    VersionedTable,
)
from leadline.sources.topics import KafkaTopic, FolderTopic, from_kafka, to_kafka
from leadline.streaming.leads import EnrichedLeads
from leadline.streaming.words import LongWords, WordCounter
from tests.logs import START_MS, contact, append_log_file, quote, record, rows


def create_key_seq_df(spark, *values):
    values_sql = ", ".join(f"({key}, {seq})" for key, seq in values)
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs(key, seq)")


def test_week_filter_and_projection_are_pushed_down(spark, tmp_path, capsys):
    log_df = append_log_file(tmp_path, [record(0, None, "line")]).read(spark)
    log_df.filter(arrived_in_week(START_MS)).select("payload").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "ReadSchema: struct<ts:timestamp,payload:string>" in plan


def test_commit_log_skips_duplicate_commit_number(spark, tmp_path):
    commits = Commits(spark, str(tmp_path))
    assert commits.write(create_key_seq_df(spark, (1, 1)), 3)
    assert not commits.write(create_key_seq_df(spark, (2, 2)), 3)
    assert rows(commits.read_all()) == [(1, 1)]


def test_failed_write_keeps_previous_version_and_leaves_no_temp_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(create_key_seq_df(spark, (1, 1)))
    with pytest.raises(Exception, match="out of luck"):
        table.replace(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('out of luck')) AS key"
            )
        )
    assert rows(table.read()) == [(1, 1)]
    assert [entry.name for entry in tmp_path.iterdir()] == ["commit=0"]


def test_carry_over_retains_versions_for_replay_and_from_other_writers(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).carry_over(create_key_seq_df(spark, (1, 0)), 0)
    table = VersionedTable(spark, str(tmp_path))
    for batch_no in (1, 2, 5):
        table.carry_over(create_key_seq_df(spark, (1, batch_no)), batch_no)
    assert table.versions.numbers() == [0, 2, 5]
    assert rows(table.read(before=5)) == [(1, 2)]


def test_replace_partitions_overwrites_only_input_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.replace_partitions(create_key_seq_df(spark, (1, 10), (2, 20), (2, 21)), 0)
    table.replace_partitions(create_key_seq_df(spark, (2, 22), (3, 30)), 1)
    assert rows(table.read()) == [(1, 10), (2, 22), (3, 30)]
    assert rows(table.read([1, 9])) == [(1, 10)]
    assert rows(table.read([9])) == []


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    for batch_no in range(7):
        previous_rows = sorted(expected.items())
        updates = {batch_no % 3: -batch_no, 10 + batch_no: batch_no}
        expected |= updates
        table.upsert(create_key_seq_df(spark, *updates.items()), batch_no)
        assert rows(table.read()) == sorted(expected.items())
    assert rows(table.read(before=6)) == previous_rows
    assert rows(table.lookup(create_key_seq_df(spark, (1, 0), (99, 0)), before=7)) == [
        (1, -4)
    ]
    assert (table.snapshots.numbers(), table.changes.numbers()) == ([3, 5], [4, 5, 6])


def test_large_snapshot_defers_compaction_for_small_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_SNAPSHOT_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_CHANGES", 4)
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    table.upsert(spark.range(50_000).selectExpr("int(id) AS key", "hash(id) AS seq"), 0)
    for batch_no in range(1, 8):
        assert table.snapshots.numbers() == ([1] if batch_no > 2 else [])
        table.upsert(create_key_seq_df(spark, (1, batch_no)), batch_no)
    assert table.snapshots.numbers() == [1, 6]
    assert (
        rows(table.read().filter("key = 1")) == [(1, 7)]
        and table.read().count() == 50_000
    )


def test_jobs_can_be_chained_through_a_topic(spark, tmp_path):
    words = FolderTopic(str(tmp_path / "words"))
    counter = WordCounter(spark=spark, checkpoint=str(tmp_path / "second"), lines=words)
    for line in ("a string to filter", "one more string"):
        lines = append_log_file(tmp_path / "lines", [record(0, "sender", line)])
        LongWords(
            spark=spark, checkpoint=f"{tmp_path}/first", lines=lines, output=words
        ).drain()
        counter.drain()
    assert rows(counter.stored_counts()) == [("filter", 1), ("string", 2)]


def test_reusing_output_with_new_checkpoint_raises(spark, tmp_path):
    lines = append_log_file(tmp_path / "lines", [record(0, None, "string")])
    job_kwargs = {
        "spark": spark,
        "lines": lines,
        "output": FolderTopic(str(tmp_path / "words")),
    }
    LongWords(**job_kwargs, checkpoint=str(tmp_path / "old")).drain()
    with pytest.raises(Exception, match="written from another checkpoint"):
        LongWords(**job_kwargs, checkpoint=str(tmp_path / "new")).drain()


def test_checkpoint_mismatch_is_detected_when_first_batch_has_no_output(
    lead_job, tmp_path
):
    lead_job(EnrichedLeads, [quote(0, "1")], [contact(0, "1")]).drain()
    job = lead_job(EnrichedLeads)
    append_log_file(tmp_path / "others", [])
    job.quotes = FolderTopic(
        append_log_file(tmp_path / "others", [quote(1, "1")]).path, files_per_batch=1
    )
    job.checkpoint = str(tmp_path / "new")
    with pytest.raises(Exception, match="written from another checkpoint"):
        job.drain()


def test_kafka_round_trip_preserves_keys_values_and_order(spark):
    now = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    sent = [
        (b"k", "Zoë".encode(), 1, 7, now),
        (None, b"", 0, 8, now),
        (b"gone", None, 1, 8, now),
    ]
    messages_df = spark.createDataFrame(
        sent,
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP",
    )
    records_df = from_kafka(messages_df).orderBy("ts_ms", "seq")
    assert records_df.select(count_distinct("seq")).first()[0] == 3
    assert [row.payload for row in records_df.collect()] == ["Zoë", "", None]
    assert [row[:2] for row in to_kafka(records_df).collect()] == [
        row[:2] for row in sent
    ]


def test_kafka_options_can_be_overridden():
    topic = KafkaTopic(
        "broker.example:9092", "quotes", options={"startingOffsets": "latest"}
    )
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "quotes",
        "startingOffsets": "latest",
    }


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert get_work_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert get_work_dir(spark) != get_work_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
