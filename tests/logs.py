"""Helpers for building small test logs and comparing results. All data is synthetic."""

import json
import os
import time
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from leadline.functions.times import epoch_ms
from leadline.operators.requests import request_records
from leadline.sources.topics import FolderTopic

START_MS = epoch_ms("2024-01-01")

TIMESTAMP_TYPE = pa.timestamp("ms", tz="UTC")
FILE_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "ts": TIMESTAMP_TYPE,
        "sent_at": TIMESTAMP_TYPE,
        "partition_no": pa.int32(),
        "record_key": pa.string(),
        "payload": pa.string(),
        "stored_count": pa.int32(),
    }
)

_counter = count(1)


def record(seconds, key, payload, **columns):
    """Build a log record arriving `seconds` after START_MS, serializing dict payloads as JSON."""
    return {
        "seq": next(_counter),
        "ts": START_MS + round(seconds * 1000),
        "partition_no": 0,
        "record_key": key,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    } | columns


def quote(seconds, user, reference="ref", offers=1, key="event"):
    fields = {
        "eventId": key,
        "reference": reference,
        "userId": user,
        "quotesNumber": offers,
    }
    return record(seconds, key, fields)


def contact(seconds, user, name="Ada", number="1", **fields):
    return record(
        seconds, user, {"id": user, "name": name, "telephoneNumber": number} | fields
    )


def append_log_file(log_dir, records):
    """Append a file to a log directory and return its topic. Streams read files in append order."""
    log_dir = Path(log_dir)
    log_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(log_dir.iterdir()))
    temp_file = log_dir / "_writing"
    pq.write_table(pa.Table.from_pylist(records, FILE_SCHEMA), temp_file)
    os.utime(temp_file, (time.time() + file_index,) * 2)
    temp_file.rename(log_dir / f"part-{file_index:04}.parquet")
    return FolderTopic(str(log_dir))


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def as_if_large(spark):
    """Treat every table as large: disable automatic broadcast joins and split skewed keys."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def delete_last_commits(checkpoint_root):
    """Delete each checkpoint's latest commit to simulate a crash between output and commit."""
    for commits_dir in Path(checkpoint_root).rglob("commits"):
        if (commits_dir.parent / "offsets").exists():
            last_batch_id = max(
                int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def published(job, *columns):
    """Drain a lead job and return the selected columns of all requests in its output."""
    job.drain()
    return rows(request_records(job.output.read(job.spark)), *columns)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet logs in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert _to_multiset(actual) == _to_multiset(expected)
    return actual.num_rows


def _to_multiset(table):
    return Counter(tuple(row.values()) for row in table.to_pylist())
